-- uses: checked_ad_rows
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AT TIME ZONE 'UTC' AS hour_start,
    sum(copies)::bigint AS delivered_rows, count(*) AS distinct_rows,
    count(*) FILTER (bad_fields <> '') AS invalid_rows,
    count(DISTINCT run_id) AS runs, count(DISTINCT request_account_id) AS accounts,
    min(try_cast(date_start AS date)) FILTER (bad_fields = '') AS oldest_date
FROM checked_ad_rows
JOIN (SELECT run_id, page, pos, count(*) AS copies FROM ad_feed GROUP BY ALL) USING (run_id, page, pos)
GROUP BY hour_start
