-- Every raw ad row with the list values that the load reads, and its faulty columns.
-- uses: raw_ad_rows
SELECT *,
    list_filter(actions, lambda a: a.action_type = 'purchase')[1].value AS purchases_text,
    list_filter(actions, lambda a: a.action_type = 'video_view')[1].value AS views_text,
    list_filter(action_values, lambda a: a.action_type = 'purchase')[1].value AS value_text,
    list_filter(video_thruplay_watched_actions, lambda a: a.action_type = 'video_view')[1].value AS thruplays_text,
    outbound_clicks_ctr[1].value AS ctr_text,
    concat_ws(',',
        if(ad_id IS NULL, 'ad_id', NULL),
        if(date_start ~ a_date AND year(try_cast(date_start AS date)) > 0, NULL, 'date_start'),
        if(date_stop ~ a_date AND year(try_cast(date_stop AS date)) > 0, NULL, 'date_stop'),
        if(impressions <> '' AND impressions !~ an_integer, 'impressions', NULL),
        if(spend <> '' AND spend !~ a_decimal, 'spend', NULL),
        if(clicks <> '' AND clicks !~ an_integer, 'clicks', NULL),
        if(purchases_text !~ a_decimal OR views_text !~ a_decimal, 'actions', NULL),
        if(value_text !~ a_decimal, 'action_values', NULL),
        if(thruplays_text !~ a_decimal, 'video_thruplay_watched_actions', NULL),
        if(ctr_text !~ a_decimal, 'outbound_clicks_ctr', NULL)
    ) AS bad_fields
FROM (
    SELECT *,
        '^ *\d{4}-\d\d-\d\d *$' AS a_date,
        '^ *[-+]?\d{1,12} *$' AS an_integer,
        '^ *[-+]?\d{1,12}(\.\d+)? *$' AS a_decimal
    FROM raw_ad_rows
)
