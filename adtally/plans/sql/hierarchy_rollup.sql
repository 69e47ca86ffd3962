-- uses: zeroed_ad_days
SELECT *, purchase_value / nullif(spend, 0) AS roas, spend / nullif(purchases, 0) AS cpa,
    100 * clicks / nullif(impressions, 0) AS cvr
FROM (
    SELECT month_year,
        CASE grouping(account_id, campaign_id, adset_id)
            WHEN 7 THEN 'month' WHEN 3 THEN 'account' WHEN 1 THEN 'campaign' ELSE 'adset' END AS grain,
        account_id, campaign_id, adset_id, count(DISTINCT ad_id) AS ads,
        sum(impressions)::bigint AS impressions, sum(clicks)::bigint AS clicks, sum(spend)::decimal(18, 2) AS spend,
        sum(purchases)::bigint AS purchases, sum(purchase_value)::decimal(18, 2) AS purchase_value
    FROM zeroed_ad_days
    GROUP BY month_year, ROLLUP (account_id, campaign_id, adset_id)
)
