-- The 15 figures per month, both pooled and per account. Money is in cents, so that a / b can be
-- rounded in integers: (2a + sign(a) |b|) // 2b.
-- uses: ad_days, account_days
WITH ads AS (
    SELECT grouping(account_id) = 1 AS pooled, account_id, month_year,
        (sum(spend) * 100)::hugeint AS s, (sum(purchase_value) * 100)::hugeint AS v,
        sum(impressions) AS i, sum(clicks) AS c, sum(purchases) AS p,
        sum(video_thruplay_watched_actions) AS t, sum(video_watched_actions) AS w,
        sum((outbound_ctr::decimal(38, 4) * 10000)::hugeint * impressions) AS o
    FROM ad_days
    GROUP BY month_year, ad_id, ROLLUP (account_id)
), months AS (
    SELECT pooled, account_id, month_year, sum(columns(['s', 'v', 'i', 'c', 'p', 't', 'w', 'o'])),
        count(*) FILTER (s > 100000 AND 2 * v > 11 * s) AS champions
    FROM ads
    GROUP BY ALL
), audiences AS (
    SELECT grouping(account_id) = 1 AS pooled, account_id, month_year,
        (sum(frequency) * 10000)::hugeint AS f, count(frequency) AS n, sum(reach) AS reach
    FROM account_days
    GROUP BY month_year, ROLLUP (account_id)
)
SELECT m.pooled, m.account_id, m.month_year,
    (s * 0.01)::decimal(18, 2) AS total_spend,
    i::bigint AS total_impressions,
    p::bigint AS total_purchases,
    (v * 0.01)::decimal(18, 2) AS total_purchase_value,
    c::bigint AS total_clicks,
    coalesce(reach, 0)::bigint AS avg_reach,
    try_cast((20000 * v + sign(v) * abs(s)) // nullif(2 * s, 0) * 0.0001 AS decimal(18, 4)) AS avg_roas,
    try_cast((2 * s + sign(s) * abs(p)) // nullif(2 * p, 0) * 0.01 AS decimal(18, 2)) AS avg_cpa,
    try_cast((2000000 * c + sign(c) * abs(i)) // nullif(2 * i, 0) * 0.0001 AS decimal(18, 4)) AS avg_cvr,
    try_cast((2000000 * t + sign(t) * abs(i)) // nullif(2 * i, 0) * 0.0001 AS decimal(18, 4)) AS avg_hook_rate,
    try_cast((2000000 * w + sign(w) * abs(i)) // nullif(2 * i, 0) * 0.0001 AS decimal(18, 4)) AS avg_hold_rate,
    try_cast((2 * s + sign(s) * abs(t)) // nullif(2 * t, 0) * 0.01 AS decimal(18, 2)) AS avg_cost_per_hook,
    try_cast((2 * o + sign(o) * abs(i)) // nullif(2 * i, 0) * 0.0001 AS decimal(18, 4)) AS avg_outbound_ctr,
    coalesce((2 * f + sign(f) * n) // nullif(2 * n, 0) * 0.0001, 0)::decimal(18, 4) AS avg_frequency,
    champions AS champion_ads_count
FROM months AS m
LEFT JOIN audiences AS a
    ON a.month_year = m.month_year AND a.pooled = m.pooled AND a.account_id IS NOT DISTINCT FROM m.account_id
