-- uses: ad_days=load_ad_days, account_days=load_account_days, refresh_monthly_summary
SELECT * EXCLUDE (id, updated_at) FROM refresh_monthly_summary
