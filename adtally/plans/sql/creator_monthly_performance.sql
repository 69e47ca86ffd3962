-- uses: zeroed_ad_days, name_tags
WITH credited AS (
    SELECT *, creator_1 AS creator FROM zeroed_ad_days LEFT JOIN name_tags USING (adset_name)
    UNION ALL
    SELECT *, creator_2 FROM zeroed_ad_days JOIN name_tags USING (adset_name) WHERE creator_2 IS NOT NULL
), totals AS (
    SELECT month_year, creator, count(DISTINCT ad_id) AS ads, sum(impressions)::bigint AS impressions,
        sum(spend)::decimal(18, 2) AS spend, sum(purchases)::bigint AS purchases,
        sum(purchase_value)::decimal(18, 2) AS purchase_value,
        sum(purchase_value) / nullif(sum(spend), 0) AS roas,
        sum(spend) / nullif(sum(purchases), 0) AS cpa,
        100 * sum(video_watched_actions) / nullif(sum(impressions), 0) AS view_rate,
        100 * sum(video_thruplay_watched_actions) / nullif(sum(impressions), 0) AS thruplay_rate
    FROM credited
    GROUP BY month_year, creator
)
SELECT month_year, creator,
    if(creator IS NULL, NULL, 1 + (
        SELECT count(creator) FROM totals WHERE month_year = own.month_year AND purchase_value > own.purchase_value
    ))::int AS place,
    * EXCLUDE (month_year, creator)
FROM totals AS own
