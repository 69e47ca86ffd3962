-- uses: ad_days
SELECT month_year, account_id, sum(spend)::double AS spend_estimate,
    sum(sum(spend)) OVER (PARTITION BY month_year)::decimal(18, 2) AS month_spend
FROM ad_days
WHERE spend > 0 AND account_id IS NOT NULL
GROUP BY month_year, account_id
QUALIFY 50 * sum(spend) >= month_spend
