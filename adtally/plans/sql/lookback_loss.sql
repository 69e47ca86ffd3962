-- uses: ad_rows
WITH lookbacks AS (
    SELECT unnest([0, 1, 3, 7, 14, 28]) AS days_back
), early AS (
    SELECT * FROM ad_rows JOIN lookbacks ON lag_days <= days_back
    QUALIFY row_number() OVER (PARTITION BY days_back, ad_id, date_start, date_stop ORDER BY recency) = 1
), compared AS (
    SELECT days_back, f.spend - e.spend AS spend, f.purchases - e.purchases AS purchases,
        f.purchase_value - e.purchase_value AS revenue, f.purchase_value AS final_value
    FROM early AS e JOIN ad_rows AS f USING (ad_id, date_start, date_stop)
    WHERE f.recency = 1 AND f.lag_days > days_back
)
SELECT days_back, count(spend) AS ad_days,
    count(*) FILTER (spend <> 0 OR purchases <> 0 OR revenue <> 0) AS revised_days,
    coalesce(sum(spend), 0)::decimal(18, 2) AS spend_missed,
    coalesce(sum(purchases), 0)::bigint AS purchases_missed,
    coalesce(sum(revenue), 0)::decimal(18, 2) AS value_missed,
    coalesce(sum(final_value), 0)::decimal(18, 2) AS final_value
FROM lookbacks LEFT JOIN compared USING (days_back)
GROUP BY days_back
