-- uses: ad_id_month_roas
WITH by_roas AS (
    SELECT *, unnest([3.5, 4.5, 5.5, 6.5, 7.5])::decimal(18, 4) AS min_roas FROM ad_id_month_roas
), by_both AS (
    SELECT *, unnest([500, 1000, 2000, 5000])::decimal(18, 2) AS min_spend FROM by_roas
), judged AS (
    SELECT *, spend > min_spend AND purchase_value > min_roas * spend::decimal(24, 2) AS passes FROM by_both
)
SELECT month_year, min_roas, min_spend, count(*) FILTER (passes) AS champion_count,
    coalesce(sum(spend) FILTER (passes), 0)::decimal(18, 2) AS champion_spend,
    champion_spend / nullif(sum(spend), 0) AS spend_share
FROM judged
GROUP BY month_year, min_roas, min_spend
