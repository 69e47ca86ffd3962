WITH pages AS (
    SELECT DISTINCT run_id, request_account_id, fetched_at, page, if(json_valid(body), body, NULL) AS body
    FROM ad_pages
), elements AS (
    SELECT * EXCLUDE (body, data), unnest(range(len(data)))::int AS pos, unnest(data) AS e
    FROM (SELECT *, json_extract(body, '$.data[*]') AS data FROM pages)
), lists AS (
    SELECT *, list_transform(
        ['actions', 'action_values', 'video_thruplay_watched_actions', 'video_30_sec_watched_actions',
         'outbound_clicks_ctr'],
        lambda member: if(json_type(json_extract(e, member)) = 'ARRAY', list_transform(
            json_extract(json_extract(e, member), '$[*]'),
            lambda entry: if(json_type(entry) = 'OBJECT',
                             {'action_type': entry ->> 'action_type', 'value': entry ->> 'value'}, NULL)
        ), NULL)
    ) AS lists
    FROM elements
)
SELECT run_id, request_account_id, fetched_at, page, pos,
    e ->> 'ad_id' AS ad_id, e ->> 'ad_name' AS ad_name,
    e ->> 'adset_id' AS adset_id, e ->> 'adset_name' AS adset_name,
    e ->> 'campaign_id' AS campaign_id, e ->> 'campaign_name' AS campaign_name,
    e ->> 'account_id' AS account_id, e ->> 'date_start' AS date_start, e ->> 'date_stop' AS date_stop,
    e ->> 'impressions' AS impressions, e ->> 'spend' AS spend, e ->> 'clicks' AS clicks,
    lists[1] AS actions, lists[2] AS action_values, lists[3] AS video_thruplay_watched_actions,
    lists[4] AS video_30_sec_watched_actions, lists[5] AS outbound_clicks_ctr,
    e ->> 'created_time' AS created_time
FROM lists
