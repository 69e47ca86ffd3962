-- uses: ad_month_metrics
SELECT * FROM ad_month_metrics
WHERE spend > 1000 AND 2 * purchase_value::decimal(24, 2) > 11 * spend::decimal(24, 2)
