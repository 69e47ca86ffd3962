-- The exact number of ads in each account's trailing 28 days, which the rolling sketches estimate.
WITH delivered AS (
    SELECT * FROM stored_ad_days WHERE impressions > 0
)
SELECT today.account_id, today.date_start, count(*) AS ad_days_28d, count(DISTINCT ad_id) AS ads_28d
FROM (SELECT DISTINCT account_id, date_start FROM delivered) AS today
JOIN delivered AS past ON past.account_id IS NOT DISTINCT FROM today.account_id
WHERE today.date_start - past.date_start BETWEEN 0 AND 27
GROUP BY ALL
