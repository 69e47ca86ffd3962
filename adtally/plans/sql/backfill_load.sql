-- uses: raw_ad_rows=ad_feed_in_backfill, raw_account_rows=account_feed_in_backfill
-- uses: ad_days=load_ad_days, account_days=load_account_days, refresh_monthly_summary
SELECT * EXCLUDE (id) FROM refresh_monthly_summary
