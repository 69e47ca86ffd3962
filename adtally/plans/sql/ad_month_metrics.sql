-- uses: ad_days
SELECT * EXCLUDE (weighted_ctr),
    100 * clicks / nullif(impressions, 0) AS cvr,
    spend / nullif(purchases, 0) AS cpa,
    purchase_value / nullif(spend, 0) AS roas,
    100 * video_thruplay_watched_actions / nullif(impressions, 0) AS hook_rate,
    100 * video_watched_actions / nullif(impressions, 0) AS hold_rate,
    spend / nullif(video_thruplay_watched_actions, 0) AS cost_per_hook,
    weighted_ctr / nullif(impressions, 0) AS outbound_ctr
FROM (
    SELECT month_year, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id,
        sum(impressions)::bigint AS impressions,
        sum(spend)::decimal(18, 2) AS spend,
        sum(clicks)::bigint AS clicks,
        sum(purchases)::bigint AS purchases,
        sum(purchase_value)::decimal(18, 2) AS purchase_value,
        sum(video_thruplay_watched_actions)::bigint AS video_thruplay_watched_actions,
        sum(video_watched_actions)::bigint AS video_watched_actions,
        sum(outbound_ctr::decimal(38, 4) * impressions) AS weighted_ctr
    FROM ad_days
    GROUP BY ALL
)
