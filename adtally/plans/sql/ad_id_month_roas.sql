-- uses: ad_days
SELECT *, purchase_value / nullif(spend, 0) AS roas,
    coalesce(spend > 1000 AND 2 * purchase_value::decimal(24, 2) > 11 * spend::decimal(24, 2), false) AS champion
FROM (
    SELECT month_year, ad_id, sum(columns(['spend', 'purchase_value']))::decimal(18, 2) FROM ad_days GROUP BY ALL
)
