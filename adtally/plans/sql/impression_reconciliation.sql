SELECT account_id, date_start, coalesce(ad_rows, 0) AS ad_rows, ad_impressions, account_impressions,
    account_impressions - ad_impressions AS gap,
    CASE WHEN account_impressions IS NULL THEN 'ads_only' WHEN ad_impressions IS NULL THEN 'account_only'
         WHEN gap = 0 THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT account_id, date_start, count(*) AS ad_rows, sum(coalesce(impressions, 0))::bigint AS ad_impressions
    FROM stored_ad_days
    GROUP BY ALL
)
FULL JOIN (
    SELECT account_id, date_start, coalesce(impressions, 0) AS account_impressions FROM stored_account_days
) USING (account_id, date_start)
