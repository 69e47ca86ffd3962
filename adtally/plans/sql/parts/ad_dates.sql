-- One row per ad and start date.
-- uses: zeroed_ad_days
SELECT ad_id, month_year, date_start, sum(columns(['impressions', 'spend', 'clicks', 'purchases', 'purchase_value']))
FROM zeroed_ad_days
GROUP BY ALL
