-- uses: ad_days
SELECT *, 100 * views / nullif(impressions, 0) AS hook_rate, 100 * thruplays / nullif(impressions, 0) AS hold_rate,
    spend / nullif(views, 0) AS cost_per_hook, 100 * thruplays / nullif(views, 0) AS completion_rate
FROM (
    SELECT month_year, ad_id, sum(impressions)::bigint AS impressions, sum(spend)::decimal(18, 2) AS spend,
        sum(video_watched_actions)::bigint AS views, sum(video_thruplay_watched_actions)::bigint AS thruplays
    FROM ad_days
    GROUP BY ALL
)
