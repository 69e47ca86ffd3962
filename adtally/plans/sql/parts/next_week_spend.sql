-- What each account that was active in the week up to 2025-03-20 spent on the seven days after.
WITH active AS (
    SELECT DISTINCT account_id, date '2025-03-20' + unnest(range(1, 8))::int AS date_start
    FROM stored_ad_days
    WHERE account_id IS NOT NULL AND date_start BETWEEN '2025-03-14' AND '2025-03-20'
)
SELECT account_id, date_start AS forecast_date, coalesce(sum(spend), 0)::decimal(18, 2) AS actual_spend
FROM active LEFT JOIN stored_ad_days USING (account_id, date_start)
GROUP BY ALL
