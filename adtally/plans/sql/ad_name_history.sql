WITH marked AS (
    SELECT *,
        placement IS DISTINCT FROM lag(placement) OVER (PARTITION BY ad_id ORDER BY date_start, date_stop) AS opens
    FROM (
        SELECT *, [ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id] AS placement
        FROM stored_ad_days
    )
), numbered AS (
    SELECT *, sum(opens::int) OVER (PARTITION BY ad_id ORDER BY date_start, date_stop)::int AS version_no FROM marked
), versions AS (
    SELECT ad_id, version_no, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id,
        min(date_start) AS valid_from, count(*) AS row_count
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (row_count), lead(valid_from) OVER (PARTITION BY ad_id ORDER BY version_no) AS valid_to, row_count
FROM versions
