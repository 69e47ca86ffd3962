-- uses: account_rows
SELECT account_id, date_start, date_stop, strftime(date_start, '%Y-%m') AS month_year,
    frequency, impressions, reach, fetched_at
FROM account_rows
QUALIFY row_number() OVER (
    PARTITION BY account_id, date_start ORDER BY fetched_at DESC, run_id DESC, page DESC, pos DESC
) = 1
