-- The valid ad rows, typed. Recency 1 marks the latest arrival of each ad-day.
-- uses: checked_ad_rows
WITH typed AS (
    SELECT run_id, page, pos, fetched_at,
        ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id,
        try_cast(date_start AS date) AS date_start,
        try_cast(date_stop AS date) AS date_stop,
        if(created_time[:10] ~ '\d{4}-\d\d-\d\d' AND created_time[:4] <> '0000',
           try_cast(created_time[:10] AS date), NULL) AS ad_created_time,
        coalesce(try_cast(impressions AS bigint), 0) AS impressions,
        coalesce(try_cast(clicks AS bigint), 0) AS clicks,
        coalesce(try_cast(spend AS decimal(20, 6)), 0) AS exact_spend,
        coalesce(try_cast(value_text AS decimal(20, 6)), 0) AS exact_value,
        trunc(coalesce(try_cast(purchases_text AS decimal(20, 6)), 0))::bigint AS purchases,
        trunc(coalesce(try_cast(thruplays_text AS decimal(20, 6)), 0))::bigint AS video_thruplay_watched_actions,
        trunc(coalesce(try_cast(views_text AS decimal(20, 6)), 0))::bigint AS video_watched_actions,
        if(len(outbound_clicks_ctr) > 0,
           round(coalesce(try_cast(ctr_text AS decimal(20, 6)), 0), 4), NULL)::decimal(18, 4) AS outbound_ctr,
        actions, action_values
    FROM checked_ad_rows
    WHERE bad_fields = ''
)
SELECT *,
    round(exact_spend, 2)::decimal(18, 2) AS spend,
    round(exact_value, 2)::decimal(18, 2) AS purchase_value,
    strftime(date_start, '%Y-%m') AS month_year,
    make_timestamp(epoch_us(fetched_at))::date AS fetched_on,
    fetched_on - date_start AS lag_days,
    row_number() OVER (
        PARTITION BY ad_id, date_start, date_stop ORDER BY fetched_at DESC, run_id DESC, page DESC, pos DESC
    ) AS recency
FROM typed
