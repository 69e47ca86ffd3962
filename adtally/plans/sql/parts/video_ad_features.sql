-- The video ads that are sorted into segments, with their features.
-- uses: zeroed_ad_days
SELECT ad_id, 100 * sum(clicks) / sum(impressions) AS cvr,
    100 * sum(video_watched_actions) / sum(impressions) AS view_rate,
    100 * sum(video_thruplay_watched_actions) / sum(video_watched_actions) AS completion_rate
FROM zeroed_ad_days
GROUP BY ad_id
HAVING sum(impressions) >= 1000 AND sum(video_watched_actions) > 0
