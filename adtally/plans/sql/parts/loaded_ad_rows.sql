-- The valid ad rows that a load writes: each key's latest, unless the stored row was fetched later.
-- uses: ad_rows
SELECT ad_rows.*
FROM ad_rows LEFT JOIN stored_ad_days AS stored USING (ad_id, date_start, date_stop)
WHERE recency = 1 AND (stored.fetched_at > ad_rows.fetched_at) IS NOT TRUE
