-- uses: ad_dates
WITH dates AS (
    SELECT *, max(if(purchases > 0, date_start, NULL)) OVER (PARTITION BY ad_id ORDER BY date_start) AS last_sale,
        max(date_start) OVER (PARTITION BY ad_id) AS latest
    FROM ad_dates
)
SELECT ad_id, min(date_start) AS first_date, max(date_start) AS last_date, count(*) AS dry_dates,
    sum(spend)::decimal(18, 2) AS spend, last_date = latest AS ongoing
FROM dates
WHERE purchases <= 0
GROUP BY ad_id, last_sale, latest
HAVING count(*) >= 3 AND sum(spend) > 0
