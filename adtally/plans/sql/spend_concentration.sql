-- uses: zeroed_ad_days
WITH ads AS (
    SELECT account_id, month_year, ad_id, sum(spend) AS own FROM zeroed_ad_days GROUP BY ALL HAVING own > 0
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(own) OVER largest_first AS so_far,
        sum(own) OVER (PARTITION BY account_id, month_year) AS total
    FROM ads
    WINDOW largest_first AS (PARTITION BY account_id, month_year ORDER BY own DESC, ad_id)
)
SELECT account_id, month_year, count(*) AS ads, sum(own)::decimal(18, 2) AS spend, max(own / total) AS top_share,
    min(place) FILTER (5 * so_far >= 4 * total) AS ads_for_80, sum(pow(own / total, 2)) AS concentration
FROM ranked
GROUP BY ALL
