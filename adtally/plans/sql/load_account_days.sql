-- New rows get a random id, which is left null here.
-- uses: account_daily_records
WITH written AS (
    SELECT stored.id, incoming.*, timestamptz '2025-07-01 00:00:00+00' AS updated_at
    FROM account_daily_records AS incoming
    LEFT JOIN stored_account_days AS stored USING (account_id, date_start)
    WHERE (stored.fetched_at > incoming.fetched_at) IS NOT TRUE
)
SELECT * FROM written
UNION ALL BY NAME
SELECT *, strftime(date_start, '%Y-%m') AS month_year
FROM stored_account_days ANTI JOIN written USING (account_id, date_start)
