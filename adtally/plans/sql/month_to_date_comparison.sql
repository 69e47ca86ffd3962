-- uses: zeroed_ad_days
WITH totals AS (
    SELECT account_id,
        sum(if(month_year = '2025-03', spend, 0))::decimal(18, 2) AS spend,
        sum(if(month_year = '2025-03', purchases, 0))::bigint AS purchases,
        sum(if(month_year = '2025-03', purchase_value, 0))::decimal(18, 2) AS purchase_value,
        sum(if(month_year = '2025-02', spend, 0))::decimal(18, 2) AS prev_spend,
        sum(if(month_year = '2025-02', purchases, 0))::bigint AS prev_purchases,
        sum(if(month_year = '2025-02', purchase_value, 0))::decimal(18, 2) AS prev_purchase_value
    FROM zeroed_ad_days
    WHERE month_year IN ('2025-02', '2025-03') AND day(date_start) <= 20
    GROUP BY account_id
)
SELECT account_id, spend, purchases, purchase_value, purchase_value / nullif(spend, 0) AS roas,
    prev_spend, prev_purchases, prev_purchase_value, prev_purchase_value / nullif(prev_spend, 0) AS prev_roas,
    spend / nullif(prev_spend, 0) * 100 AS spend_index
FROM totals
