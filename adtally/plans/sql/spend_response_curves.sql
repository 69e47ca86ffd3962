-- uses: zeroed_ad_days
WITH dates AS (
    SELECT campaign_id, date_start, ln(sum(spend)) AS x, ln(sum(purchase_value)) AS y
    FROM zeroed_ad_days
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(spend) > 0 AND sum(purchase_value) > 0
)
SELECT campaign_id, count(*) AS usable_dates, covar_pop(x, y) / var_pop(x) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept, if(count(DISTINCT y) > 1, pow(corr(x, y), 2), NULL) AS r_squared
FROM dates
GROUP BY campaign_id
HAVING count(*) >= 14 AND count(DISTINCT x) > 1
