-- The old store's summary after the hand-over of an account.
-- uses: ad_days=remaining_ad_days, account_days=remaining_account_days, refresh_monthly_summary
SELECT 'remaining' AS store, month_year,
    (SELECT count(*) FROM ad_days WHERE month_year = figures.month_year) AS ad_rows,
    (SELECT count(*) FROM account_days WHERE month_year = figures.month_year) AS account_rows,
    * EXCLUDE (id, month_year, updated_at)
FROM refresh_monthly_summary AS figures
WHERE month_year IN (SELECT month_year FROM ad_days)
    OR month_year NOT IN (SELECT strftime(date_start, '%Y-%m') FROM stored_ad_days)
