-- uses: raw_ad_rows=scan_ad_pages, ad_rows
SELECT run_id, page, pos, fetched_at, ad_id, account_id, date_start, date_stop,
    impressions, spend, clicks, purchases, purchase_value,
    video_thruplay_watched_actions, video_watched_actions, outbound_ctr
FROM ad_rows
