-- uses: ad_id_month_roas
WITH launches AS (
    SELECT ad_id, min(ad_created_time) AS created, strftime(created, '%Y-%m') AS launch_month
    FROM stored_ad_days
    WHERE ad_created_time IS NOT NULL
    GROUP BY ad_id
), cells AS (
    SELECT launch_month, date_diff('month', created, (month_year || '-01')::date)::int AS month_offset,
        count(*) FILTER (spend > 0) AS active_ads, count(*) FILTER (champion) AS champions,
        coalesce(sum(spend), 0)::decimal(18, 2) AS spend,
        coalesce(sum(purchase_value), 0)::decimal(18, 2) AS purchase_value
    FROM ad_id_month_roas JOIN launches USING (ad_id)
    GROUP BY launch_month, month_offset
)
SELECT launch_month, month_offset, cohort_ads, active_ads, active_ads / cohort_ads AS active_share, champions,
    spend, purchase_value, purchase_value / nullif(spend, 0) AS roas
FROM cells JOIN (SELECT launch_month, count(*) AS cohort_ads FROM launches GROUP BY ALL) USING (launch_month)
