-- The first entry of each type in the two action lists of each ad-day's latest arrival.
-- uses: ad_rows
WITH entries AS (
    SELECT run_id, page, pos, month_year, ad_id, 'count' AS kind,
        unnest(actions) AS entry, generate_subscripts(actions, 1) AS place
    FROM ad_rows
    WHERE recency = 1
    UNION ALL
    SELECT run_id, page, pos, month_year, ad_id, 'money', unnest(action_values), generate_subscripts(action_values, 1)
    FROM ad_rows
    WHERE recency = 1
)
SELECT * EXCLUDE (entry, place), entry.action_type,
    if(entry.value ~ '^ *[-+]?\d{1,12}(\.\d+)? *$', try_cast(entry.value AS decimal(20, 6)), 0) AS amount
FROM entries
WHERE entry.action_type IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY run_id, page, pos, kind, entry.action_type)
