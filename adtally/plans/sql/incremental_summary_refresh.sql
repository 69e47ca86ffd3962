-- uses: ad_days=load_ad_days, account_days=load_account_days, monthly_summary
WITH fresh AS (
    SELECT * FROM monthly_summary
    WHERE month_year IN (SELECT month_year FROM ad_rows UNION SELECT strftime(date_start, '%Y-%m') FROM account_rows)
)
SELECT *, true AS refreshed FROM fresh
UNION ALL BY NAME
SELECT * EXCLUDE (id, updated_at), false AS refreshed FROM stored_summary ANTI JOIN fresh USING (month_year)
