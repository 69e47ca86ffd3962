-- The ad-days whose matured revenue is predicted.
-- uses: ad_rows
SELECT ad_id, date_start, date_stop,
    arg_min(purchase_value, recency) FILTER (lag_days = 1) AS early_value,
    arg_min(purchase_value, recency) FILTER (lag_days = 7) AS matured_value
FROM ad_rows
WHERE date_start >= '2025-05-08'
GROUP BY ALL
HAVING early_value IS NOT NULL
