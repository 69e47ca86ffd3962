-- uses: zeroed_ad_days, alias_matches
WITH places AS (
    SELECT *, unnest(range(1, length(upper_name) + 2)) AS place FROM alias_matches
), creators AS (
    SELECT adset_name, creator, bool_and(
        (' ' || upper_name)[place] ~ '\pL' OR upper_name[place + length(upper_alias)] ~ '\pL'
    ) AS hidden
    FROM places
    WHERE substring(upper_name, place, length(upper_alias)) = upper_alias
    GROUP BY ALL
), names AS (
    SELECT adset_name, count(DISTINCT ad_id) AS ads, sum(spend)::decimal(18, 2) AS spend
    FROM zeroed_ad_days
    GROUP BY ALL
), counted AS (
    SELECT adset_name, count(creator)::int AS creators_found, (count(*) FILTER (hidden))::int AS inside_word,
        ads, spend
    FROM names LEFT JOIN creators USING (adset_name)
    GROUP BY ALL
)
SELECT adset_name,
    CASE WHEN creators_found = 0 THEN 'untagged' WHEN inside_word > 0 THEN 'inside_word'
         WHEN creators_found > 2 THEN 'too_many' END AS issue,
    creators_found, inside_word, ads, spend
FROM counted
WHERE issue IS NOT NULL
