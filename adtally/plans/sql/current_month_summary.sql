-- uses: refresh_monthly_summary
SELECT * EXCLUDE (id, updated_at) FROM refresh_monthly_summary WHERE month_year = '2025-03'
