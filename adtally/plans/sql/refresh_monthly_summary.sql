-- New rows get a random id, which is left null here.
-- uses: monthly_summary
SELECT stored.id, fresh.*, timestamptz '2025-07-01 00:00:00+00' AS updated_at
FROM monthly_summary AS fresh LEFT JOIN stored_summary AS stored USING (month_year)
UNION ALL BY NAME
SELECT * FROM stored_summary ANTI JOIN monthly_summary USING (month_year)
