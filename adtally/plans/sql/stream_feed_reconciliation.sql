-- uses: ad_rows, account_rows
WITH ads AS (
    SELECT run_id, date_start, sum(impressions)::bigint AS ad_impressions
    FROM (
        SELECT run_id, ad_id, date_start, date_stop, arg_min(impressions, recency) AS impressions
        FROM ad_rows
        GROUP BY ALL
    )
    GROUP BY ALL
), accounts AS (
    SELECT run_id, date_start, last(impressions ORDER BY fetched_at, page, pos) AS account_impressions
    FROM account_rows
    GROUP BY ALL
)
SELECT *,
    CASE WHEN account_impressions IS NULL THEN 'ads_only' WHEN ad_impressions IS NULL THEN 'account_only'
         WHEN ad_impressions = account_impressions THEN 'equal' ELSE 'differs' END AS status
FROM ads FULL JOIN accounts USING (run_id, date_start)
