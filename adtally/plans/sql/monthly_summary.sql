-- uses: dashboard_figures
SELECT * EXCLUDE (pooled, account_id) FROM dashboard_figures WHERE pooled
