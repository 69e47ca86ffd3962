-- Stored rows (with an id) and valid feed rows (without), with their daily ratios and creator tags.
-- DuckDB divides decimals as doubles, so a / b is rounded in integers: (2a + sign(a) b) // 2b.
-- uses: ad_rows, name_tags
WITH both_kinds AS (
    SELECT * EXCLUDE (actions, action_values) FROM ad_rows
    UNION ALL BY NAME
    SELECT *, strftime(date_start, '%Y-%m') AS month_year,
        spend::decimal(24, 6) AS exact_spend, purchase_value::decimal(24, 6) AS exact_value
    FROM stored_ad_days
), millionths AS (
    SELECT *,
        (exact_spend * 1000000)::hugeint AS s,
        (exact_value * 1000000)::hugeint AS v,
        clicks::hugeint * 1000000 AS c,
        video_watched_actions::hugeint * 1000000 AS w,
        video_thruplay_watched_actions::hugeint * 1000000 AS t,
        if(impressions > 0, impressions::hugeint, NULL) AS i,
        if(purchases > 0, purchases::hugeint, NULL) AS p
    FROM both_kinds
)
SELECT * EXCLUDE (s, v, c, w, t, i, p),
    video_watched_actions AS video_view,
    try_cast((2 * c + sign(c) * i) // (2 * i) * 0.0001 AS decimal(18, 4)) AS cvr,
    try_cast(round((2 * s + sign(s) * p) // (2 * p) * 0.000001, 2) AS decimal(18, 2)) AS cpa,
    if(s > 0, try_cast(round((2000000 * v + sign(v) * s) // (2 * s) * 0.000001, 4) AS decimal(18, 4)), NULL) AS roas,
    try_cast((2 * w + sign(w) * i) // (2 * i) * 0.0001 AS decimal(18, 4)) AS hook_rate,
    try_cast((2 * t + sign(t) * i) // (2 * i) * 0.0001 AS decimal(18, 4)) AS hold_rate,
    if(w > 0, try_cast((200 * s + sign(s) * w) // (2 * w) * 0.01 AS decimal(18, 2)), NULL) AS cost_per_hook
FROM millionths LEFT JOIN name_tags USING (adset_name)
