-- The stored ad facts with 0 for every missing measure.
-- uses: ad_days
SELECT * REPLACE (
    coalesce(impressions, 0) AS impressions,
    coalesce(spend, 0) AS spend,
    coalesce(clicks, 0) AS clicks,
    coalesce(purchases, 0) AS purchases,
    coalesce(purchase_value, 0) AS purchase_value,
    coalesce(video_thruplay_watched_actions, 0) AS video_thruplay_watched_actions,
    coalesce(video_watched_actions, 0) AS video_watched_actions
)
FROM ad_days
