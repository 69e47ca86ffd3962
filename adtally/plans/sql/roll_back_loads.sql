-- uses: loaded_ad_rows
WITH other AS (
    SELECT * FROM ad_rows
    WHERE fetched_on NOT BETWEEN '2025-04-01' AND '2025-04-07'
    QUALIFY row_number() OVER (PARTITION BY ad_id, date_start, date_stop ORDER BY recency) = 1
)
SELECT ad_id, date_start, date_stop,
    CASE WHEN other.run_id IS NOT NULL AND (stored.fetched_at > other.fetched_at) IS NOT TRUE THEN 'earlier_fetch'
         WHEN stored.id IS NOT NULL THEN 'stored' ELSE 'removed' END AS outcome,
    bad.spend AS revoked_spend, bad.purchase_value AS revoked_value,
    if(outcome = 'stored', stored.fetched_at, other.fetched_at) AS fetched_at,
    if(outcome = 'stored', stored.spend, other.spend) AS spend,
    if(outcome = 'stored', stored.purchase_value, other.purchase_value) AS purchase_value
FROM loaded_ad_rows AS bad
LEFT JOIN other USING (ad_id, date_start, date_stop)
LEFT JOIN stored_ad_days AS stored USING (ad_id, date_start, date_stop)
WHERE bad.fetched_on BETWEEN '2025-04-01' AND '2025-04-07'
