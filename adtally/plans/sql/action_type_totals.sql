-- uses: first_actions
SELECT month_year, action_type, count(DISTINCT (run_id, page, pos)) AS ad_days, count(DISTINCT ad_id) AS ads,
    sum(if(kind = 'count', trunc(amount), 0))::bigint AS action_count,
    sum(if(kind = 'money', round(amount, 2), 0))::decimal(18, 2) AS action_value
FROM first_actions
GROUP BY ALL
