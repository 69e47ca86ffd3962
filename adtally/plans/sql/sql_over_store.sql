-- uses: ad_days=load_ad_days, champion_ads
WITH ads AS (
    SELECT month_year, account_id, sum(spend) AS s, sum(purchase_value) AS v,
        sign(2 * v - 11 * s) * sign(nullif(s, 0)) AS side
    FROM ad_days
    GROUP BY month_year, account_id, ad_id
), listed AS (
    SELECT month_year, account_id, count(*) AS n, sum(spend) AS spent FROM champion_ads GROUP BY ALL
)
SELECT ads.month_year, ads.account_id, sum(s)::decimal(18, 2) AS spend, sum(v)::decimal(18, 2) AS purchase_value,
    sum(v) / nullif(sum(s), 0) AS roas,
    count(*) FILTER (side > 0) AS ads_above, count(*) FILTER (side = 0) AS ads_at,
    count(*) FILTER (side IS NULL) AS ads_undefined,
    coalesce(max(n), 0) AS champions, coalesce(max(spent), 0)::decimal(18, 2) AS champion_spend
FROM ads
LEFT JOIN listed ON listed.month_year = ads.month_year AND listed.account_id IS NOT DISTINCT FROM ads.account_id
GROUP BY ALL
