-- uses: raw_ad_rows=ad_pages_in_lookback, raw_account_rows=account_pages_in_lookback
-- uses: ad_days=load_ad_days, account_days=load_account_days, refresh_monthly_summary
SELECT * EXCLUDE (id) FROM refresh_monthly_summary
