-- uses: ad_rows
WITH changes AS (
    SELECT *,
        impressions - lag(impressions) OVER history AS impressions_delta,
        (spend - lag(spend) OVER history)::decimal(18, 2) AS spend_delta,
        purchases - lag(purchases) OVER history AS purchases_delta,
        (purchase_value - lag(purchase_value) OVER history)::decimal(18, 2) AS value_delta
    FROM ad_rows
    WINDOW history AS (PARTITION BY ad_id, date_start, date_stop ORDER BY recency DESC)
)
SELECT ad_id, date_start, date_stop,
    row_number() OVER (PARTITION BY ad_id, date_start, date_stop ORDER BY recency DESC)::int AS revision,
    run_id, fetched_at, lag_days::int AS lag_days, impressions_delta, spend_delta, purchases_delta, value_delta
FROM changes
WHERE impressions_delta <> 0 OR spend_delta <> 0 OR purchases_delta <> 0 OR value_delta <> 0
