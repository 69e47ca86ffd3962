-- uses: ad_dates
WITH paired AS (
    SELECT ad_id, today.date_start, today.date_start - past.date_start < 7 AS in_week,
        past.spend, past.purchases, past.purchase_value
    FROM ad_dates AS today JOIN ad_dates AS past USING (ad_id)
    WHERE today.date_start - past.date_start BETWEEN 0 AND 27
)
SELECT ad_id, date_start, count(*) FILTER (in_week) AS dates_7d,
    (sum(spend) FILTER (in_week))::decimal(18, 2) AS spend_7d,
    (sum(purchases) FILTER (in_week))::bigint AS purchases_7d,
    sum(purchase_value) FILTER (in_week) / nullif(spend_7d, 0) AS roas_7d,
    spend_7d / nullif(purchases_7d, 0) AS cpa_7d,
    sum(spend)::decimal(18, 2) AS spend_28d,
    sum(purchase_value) / nullif(spend_28d, 0) AS roas_28d
FROM paired
GROUP BY ad_id, date_start
