-- uses: runs
WITH covered AS (
    SELECT DISTINCT request_account_id,
        make_timestamp(epoch_us(started_at))::date - unnest(range(1, coalesce(days_back, 7) + 1))::int AS day
    FROM runs
)
SELECT request_account_id, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::int AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY request_account_id ORDER BY day) AS next_day FROM covered)
WHERE next_day > day + 1
