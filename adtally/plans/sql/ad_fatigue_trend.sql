-- The weighted normal equations, solved in whole numbers.
-- uses: ad_dates
WITH moments AS (
    SELECT ad_id, count(*) AS usable_dates, min(date_start) AS first_date,
        sum(impressions) AS w, sum(impressions * x) AS wx, sum(impressions * x * x) AS wxx,
        sum(100 * clicks) AS wy, sum(100 * clicks * x) AS wxy
    FROM (SELECT *, date_start - min(date_start) OVER (PARTITION BY ad_id) AS x FROM ad_dates WHERE impressions > 0)
    GROUP BY ad_id
    HAVING count(*) >= 14
)
SELECT ad_id, usable_dates, first_date,
    (wxx * wy - wx * wxy) / (w * wxx - wx * wx) AS start_rate,
    (w * wxy - wx * wy) / (w * wxx - wx * wx) AS daily_slope
FROM moments
