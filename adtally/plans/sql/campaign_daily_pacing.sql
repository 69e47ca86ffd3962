-- uses: zeroed_ad_days
WITH dates AS (
    SELECT campaign_id, month_year,
        unnest(generate_series(min(date_start), max(date_start), INTERVAL 1 DAY))::date AS report_date
    FROM zeroed_ad_days
    GROUP BY campaign_id, month_year
)
SELECT campaign_id, report_date,
    sum(if(date_start = report_date, d.spend, 0))::decimal(18, 2) AS spend,
    sum(d.spend)::decimal(18, 2) AS spend_to_date,
    sum(purchase_value)::decimal(18, 2) AS value_to_date,
    value_to_date / nullif(spend_to_date, 0) AS roas_to_date,
    spend_to_date / day(report_date) * day(last_day(report_date)) AS projected_spend
FROM dates JOIN zeroed_ad_days AS d USING (campaign_id, month_year)
WHERE date_start <= report_date
GROUP BY campaign_id, report_date
