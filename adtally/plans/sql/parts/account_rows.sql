-- The valid account rows, typed.
-- uses: checked_account_rows
SELECT run_id, page, pos, fetched_at,
    coalesce(account_id, request_account_id) AS account_id,
    try_cast(date_start AS date) AS date_start,
    try_cast(date_stop AS date) AS date_stop,
    round(coalesce(try_cast(frequency AS decimal(20, 6)), 0), 4)::decimal(18, 4) AS frequency,
    coalesce(try_cast(impressions AS bigint), 0) AS impressions,
    coalesce(try_cast(reach AS bigint), 0) AS reach
FROM checked_account_rows
WHERE bad_fields = ''
