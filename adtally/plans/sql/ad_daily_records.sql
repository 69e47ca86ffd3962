-- uses: rated_rows
SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id,
    date_start, date_stop, month_year, ad_created_time,
    impressions, spend, clicks, purchases, purchase_value, video_thruplay_watched_actions, video_watched_actions,
    video_view, cvr, cpa, roas, hook_rate, hold_rate, cost_per_hook, outbound_ctr, creator_1, creator_2, fetched_at
FROM rated_rows
WHERE recency = 1
