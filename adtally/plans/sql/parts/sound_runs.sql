-- The runs up to 2025-06-30 that have no incomplete report.
-- uses: audited_reports
SELECT * FROM load_runs
WHERE make_timestamp(epoch_us(started_at))::date <= '2025-06-30'
    AND run_id NOT IN (SELECT run_id FROM audited_reports WHERE NOT complete)
