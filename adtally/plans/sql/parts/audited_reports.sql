-- The page audit of each report and run.
WITH pages AS (
    SELECT report, run_id, page, if(json_valid(body), body, '{}') AS body, count(*) AS copies
    FROM (SELECT 'ad' AS report, * FROM ad_pages UNION ALL SELECT 'account', * FROM account_pages)
    GROUP BY ALL
)
SELECT report, run_id, count(*) AS page_count, (sum(copies) - count(*))::bigint AS repeats,
    count(*) FILTER (json_type(body, '$.data') IS DISTINCT FROM 'ARRAY') AS unreadable,
    coalesce(sum(json_array_length(body, '$.data')), 0)::bigint AS row_count,
    list(page ORDER BY page) = range(1, page_count + 1) AND unreadable = 0
        AND arg_max(coalesce(json_extract(body, '$.has_next')::varchar, ''), page) = 'false' AS complete
FROM pages
GROUP BY report, run_id
