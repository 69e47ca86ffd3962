-- The stored ad facts of all but the departing account.
SELECT *, strftime(date_start, '%Y-%m') AS month_year
FROM stored_ad_days
WHERE account_id IS DISTINCT FROM 'act_3900000017'
