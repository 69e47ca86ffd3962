-- The exact distinct counts that the monthly, quarterly and yearly sketches estimate.
WITH periods AS (
    SELECT *, unnest([
        strftime(date_start, '%Y-%m'), year(date_start) || '-Q' || quarter(date_start), strftime(date_start, '%Y')
    ]) AS report_period
    FROM stored_ad_days
    WHERE impressions > 0
)
SELECT report_period, count(*) AS ad_days, count(DISTINCT ad_id) AS ads, count(DISTINCT adset_id) AS adsets,
    count(DISTINCT campaign_id) AS campaigns, count(DISTINCT account_id) AS accounts
FROM periods
GROUP BY report_period
