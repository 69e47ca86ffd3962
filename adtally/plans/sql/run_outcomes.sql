-- uses: ad_rows, checked_account_rows
SELECT *,
    CASE WHEN bad_ad_rows > 0 THEN 'ads_invalid'
         WHEN bad_account_rows > 0 THEN 'account_invalid'
         WHEN greatest(ad_rows, account_rows) = 0 THEN 'empty'
         WHEN least(ad_rows, account_rows) = 0 THEN 'one_sided'
         ELSE 'ok' END AS outcome
FROM (
    SELECT run_id, request_account_id,
        (SELECT count(*) FROM checked_ad_rows WHERE run_id = r.run_id) AS ad_rows,
        (SELECT count(*) FROM checked_account_rows WHERE run_id = r.run_id) AS account_rows,
        (SELECT count(*) FROM checked_ad_rows WHERE run_id = r.run_id AND bad_fields <> '') AS bad_ad_rows,
        (SELECT count(*) FROM checked_account_rows WHERE run_id = r.run_id AND bad_fields <> '') AS bad_account_rows,
        (
            SELECT count(*)
            FROM (SELECT run_id FROM ad_rows GROUP BY run_id, ad_id, date_start, date_stop HAVING count(*) > 1)
            WHERE run_id = r.run_id
        ) AS repeated_ad_keys
    FROM load_runs AS r
    WHERE landed_as = 'feed'
)
