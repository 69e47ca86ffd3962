-- uses: ad_dates
WITH so_far AS (
    SELECT today.month_year, today.ad_id, today.date_start, sum(past.spend) AS spend,
        sum(past.spend) > 1000 AND 2 * sum(past.purchase_value) > 11 * sum(past.spend) AS qualifies
    FROM ad_dates AS today JOIN ad_dates AS past USING (month_year, ad_id)
    WHERE past.date_start <= today.date_start
    GROUP BY ALL
)
SELECT month_year, ad_id, min(date_start) FILTER (qualifies) AS first_date,
    (arg_min(spend, date_start) FILTER (qualifies))::decimal(18, 2) AS spend_then,
    count(*) FILTER (qualifies) AS qualifying_dates, arg_max(qualifies, date_start) AS champion
FROM so_far
GROUP BY month_year, ad_id
HAVING bool_or(qualifies)
