-- uses: zeroed_ad_days
SELECT account_id, date_start, count(*) AS ad_days, count(*) FILTER (lag_days <= 0) AS partial_days,
    min(lag_days)::int AS shortest_lag, sum(columns(['spend', 'purchase_value']))::decimal(18, 2)
FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::date - date_start AS lag_days FROM zeroed_ad_days)
WHERE lag_days < 7 AND date_start < '2025-03-21'
GROUP BY account_id, date_start
