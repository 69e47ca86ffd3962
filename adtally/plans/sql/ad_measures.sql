-- uses: ad_rows
SELECT run_id, page, pos, impressions, spend, clicks, purchases, purchase_value,
    video_thruplay_watched_actions, video_watched_actions, outbound_ctr
FROM ad_rows
