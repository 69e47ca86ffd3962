-- uses: dashboard_figures
SELECT * EXCLUDE (pooled) FROM dashboard_figures WHERE NOT pooled
