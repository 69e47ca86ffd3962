-- Each ad set name with every alias found in it. DuckDB's upper() does not expand a sharp s by itself.
WITH names AS (
    SELECT adset_name, upper(replace(adset_name, 'ß', 'ss')) AS upper_name
    FROM (SELECT adset_name FROM stored_ad_days UNION SELECT adset_name FROM ad_feed)
), aliases AS (
    SELECT priority, upper(replace(alias, 'ß', 'ss')) AS upper_alias, coalesce(creator, alias) AS creator
    FROM creator_roster
)
SELECT * FROM names JOIN aliases ON upper_name <> '' AND contains(upper_name, upper_alias)
