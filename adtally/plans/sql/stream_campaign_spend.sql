-- uses: ad_rows
SELECT campaign_id, date_start, count(*) AS ad_days, sum(impressions)::bigint AS impressions,
    sum(spend)::decimal(18, 2) AS spend, sum(purchases)::bigint AS purchases,
    sum(purchase_value)::decimal(18, 2) AS purchase_value, sum(purchase_value) / nullif(sum(spend), 0) AS roas
FROM ad_rows
WHERE recency = 1
GROUP BY campaign_id, date_start
