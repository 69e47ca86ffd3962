-- uses: ad_rows
WITH incoming AS (
    SELECT *, (ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id, ad_created_time,
               impressions, spend, clicks, purchases, purchase_value,
               video_thruplay_watched_actions, video_watched_actions, outbound_ctr) AS content
    FROM ad_rows
    WHERE recency = 1
), stored AS (
    SELECT *, (ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id, ad_created_time,
               impressions, spend, clicks, purchases, purchase_value,
               video_thruplay_watched_actions, video_watched_actions, outbound_ctr) AS content
    FROM stored_ad_days
)
SELECT ad_id, date_start, date_stop,
    CASE WHEN s.id IS NULL THEN 'insert'
         WHEN s.fetched_at > i.fetched_at THEN 'stale'
         WHEN s.content IS NOT DISTINCT FROM i.content THEN 'same'
         ELSE 'update' END AS effect,
    if(effect = 'stale', 0, i.spend - coalesce(s.spend, 0))::decimal(18, 2) AS spend_delta,
    if(effect = 'stale', 0, i.purchase_value - coalesce(s.purchase_value, 0))::decimal(18, 2) AS value_delta
FROM incoming AS i LEFT JOIN stored AS s USING (ad_id, date_start, date_stop)
