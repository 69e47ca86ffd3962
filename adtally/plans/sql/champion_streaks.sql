-- uses: numbered_ad_months
SELECT ad_id, min(month_year) AS first_month, max(month_year) AS last_month, count(*) AS month_count,
    sum(spend)::decimal(18, 2) AS spend, sum(purchase_value)::decimal(18, 2) AS purchase_value,
    sum(purchase_value) / sum(spend) AS roas,
    max(month_year) = (SELECT max(month_year) FROM ad_days) AS ongoing
FROM (
    SELECT *, month_no - rank() OVER (PARTITION BY ad_id ORDER BY month_no) AS streak
    FROM numbered_ad_months
    WHERE champion
)
GROUP BY ad_id, streak
