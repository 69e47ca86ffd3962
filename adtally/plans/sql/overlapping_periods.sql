WITH days AS (
    SELECT id, ad_id, date_start, date_stop, spend, date_start + unnest(range(date_stop - date_start + 1))::int AS day
    FROM stored_ad_days
)
SELECT own.ad_id, own.date_start, own.date_stop,
    count(DISTINCT other.id) AS other_rows, count(DISTINCT day) AS shared_days, own.spend
FROM days AS own JOIN days AS other USING (ad_id, day)
WHERE own.id <> other.id
GROUP BY ALL
