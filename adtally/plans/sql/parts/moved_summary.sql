-- The new store's summary after the hand-over of an account.
-- uses: dashboard_figures
SELECT 'moved' AS store, month_year, ad_rows, coalesce(account_rows, 0) AS account_rows,
    figures.* EXCLUDE (pooled, account_id, month_year)
FROM dashboard_figures AS figures
JOIN (SELECT account_id, month_year, count(*) AS ad_rows FROM ad_days GROUP BY ALL) USING (account_id, month_year)
LEFT JOIN (
    SELECT account_id, month_year, count(*) AS account_rows FROM account_days GROUP BY ALL
) USING (account_id, month_year)
WHERE account_id = 'act_3900000017'
