-- The first two creators of each ad set name that has any.
-- uses: alias_matches
SELECT adset_name, list(creator ORDER BY priority)[1] AS creator_1, list(creator ORDER BY priority)[2] AS creator_2
FROM (SELECT adset_name, creator, min(priority) AS priority FROM alias_matches GROUP BY ALL)
GROUP BY adset_name
