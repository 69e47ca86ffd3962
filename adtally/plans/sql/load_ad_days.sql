-- New rows get a random id, which is left null here.
-- uses: set_up_store, ad_daily_records
WITH written AS (
    SELECT stored.id, incoming.*,
        if(stored.id IS NULL, timestamptz '2025-07-01 00:00:00+00', stored.created_at) AS created_at,
        timestamptz '2025-07-01 00:00:00+00' AS updated_at
    FROM ad_daily_records AS incoming
    LEFT JOIN stored_ad_days AS stored USING (ad_id, date_start, date_stop)
    WHERE (stored.fetched_at > incoming.fetched_at) IS NOT TRUE
)
SELECT * FROM written
UNION ALL
SELECT * FROM set_up_store ANTI JOIN written USING (ad_id, date_start, date_stop)
