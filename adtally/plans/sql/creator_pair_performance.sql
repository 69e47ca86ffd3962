-- uses: zeroed_ad_days, name_tags
WITH tagged AS (
    SELECT * FROM zeroed_ad_days JOIN name_tags USING (adset_name)
), solo AS (
    SELECT creator_1, sum(purchase_value) / nullif(sum(spend), 0) AS roas
    FROM tagged
    WHERE creator_2 IS NULL
    GROUP BY ALL
), pairs AS (
    SELECT least(creator_1, creator_2) AS creator_a, greatest(creator_1, creator_2) AS creator_b,
        count(DISTINCT ad_id) AS ads, sum(columns(['spend', 'purchase_value']))::decimal(18, 2)
    FROM tagged
    WHERE creator_2 IS NOT NULL
    GROUP BY ALL
)
SELECT *, purchase_value / nullif(spend, 0) AS roas,
    (SELECT solo.roas FROM solo WHERE creator_1 = creator_a) AS solo_roas_a,
    (SELECT solo.roas FROM solo WHERE creator_1 = creator_b) AS solo_roas_b
FROM pairs
