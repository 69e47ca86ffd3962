-- uses: ad_daily_records
WITH amounts AS (
    SELECT ad_id, date_start, date_stop,
        columns(['cvr', 'roas', 'hook_rate', 'hold_rate', 'outbound_ctr',
                 'spend', 'purchase_value', 'cpa', 'cost_per_hook', 'purchases'])::decimal(22, 4)
    FROM ad_daily_records
)
SELECT *
FROM (UNPIVOT amounts ON columns(* EXCLUDE (ad_id, date_start, date_stop)) INTO NAME column_name VALUE amount)
WHERE CASE WHEN column_name = 'purchases' THEN amount NOT BETWEEN -2147483648 AND 2147483647
           WHEN column_name IN ('spend', 'purchase_value', 'cpa', 'cost_per_hook') THEN abs(amount) >= 10000000000
           ELSE abs(amount) >= 10000 END
