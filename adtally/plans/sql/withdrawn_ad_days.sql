-- uses: ad_rows
SELECT s.ad_id, s.date_start, s.date_stop, s.account_id, s.spend, count(*) AS asking_runs
FROM stored_ad_days AS s JOIN load_runs AS r ON r.request_account_id = s.account_id
WHERE r.landed_as = 'feed'
    AND make_timestamp(epoch_us(r.started_at))::date - s.date_start BETWEEN 0 AND coalesce(r.days_back, 7)
    AND (s.fetched_at IS NULL OR r.started_at > s.fetched_at)
    AND NOT EXISTS (
        SELECT 1 FROM ad_rows AS f
        WHERE f.ad_id = s.ad_id AND f.date_start = s.date_start AND f.date_stop = s.date_stop
            AND (s.fetched_at IS NULL OR f.fetched_at > s.fetched_at)
    )
GROUP BY ALL
