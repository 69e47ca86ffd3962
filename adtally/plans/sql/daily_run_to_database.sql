-- uses: raw_ad_rows=ad_pages_in_lookback, ad_days=load_ad_days, champion_ads, loaded_ad_rows
SELECT *, (
    SELECT count(*) FROM loaded_ad_rows AS sent
    WHERE [month_year, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id] IS NOT DISTINCT FROM
        [c.month_year, c.ad_id, c.ad_name, c.adset_id, c.adset_name, c.campaign_id, c.campaign_name, c.account_id]
) AS sent_rows
FROM champion_ads AS c
