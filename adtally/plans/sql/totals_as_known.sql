-- uses: ad_rows
WITH states AS (
    SELECT month_year, known_on, ad_id, spend, purchases, purchase_value
    FROM ad_rows JOIN (SELECT DISTINCT month_year, fetched_on AS known_on FROM ad_rows) USING (month_year)
    WHERE fetched_on <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, ad_id, date_start, date_stop ORDER BY recency) = 1
), ads AS (
    SELECT month_year, known_on, ad_id, count(*) AS ad_days, sum(columns(['spend', 'purchases', 'purchase_value']))
    FROM states
    GROUP BY ALL
)
SELECT month_year, known_on, sum(ad_days)::bigint AS ad_days, sum(spend)::decimal(18, 2) AS spend,
    sum(purchases)::bigint AS purchases, sum(purchase_value)::decimal(18, 2) AS purchase_value,
    count(*) FILTER (spend > 1000 AND 2 * purchase_value > 11 * spend) AS champion_ads_count
FROM ads
GROUP BY month_year, known_on
