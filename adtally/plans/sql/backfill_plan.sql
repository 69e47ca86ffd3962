-- uses: runs=sound_runs, run_coverage_gaps
SELECT request_account_id, count(*) AS gaps, sum(gap_days)::bigint AS missing_days, min(gap_start) AS first_missing,
    (date '2025-06-30' - first_missing)::int AS days_back
FROM run_coverage_gaps
GROUP BY request_account_id
