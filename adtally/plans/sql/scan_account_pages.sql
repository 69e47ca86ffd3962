WITH pages AS (
    SELECT DISTINCT run_id, request_account_id, fetched_at, page, if(json_valid(body), body, NULL) AS body
    FROM account_pages
), elements AS (
    SELECT * EXCLUDE (body, data), unnest(range(len(data)))::int AS pos, unnest(data) AS e
    FROM (SELECT *, json_extract(body, '$.data[*]') AS data FROM pages)
)
SELECT run_id, request_account_id, fetched_at, page, pos,
    e ->> 'account_id' AS account_id, e ->> 'date_start' AS date_start, e ->> 'date_stop' AS date_stop,
    e ->> 'frequency' AS frequency, e ->> 'impressions' AS impressions, e ->> 'reach' AS reach
FROM elements
