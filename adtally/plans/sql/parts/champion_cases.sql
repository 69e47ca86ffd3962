-- The ad-months that the champion model scores.
-- uses: ad_id_month_roas
SELECT month_year, ad_id, coalesce(sum(ad_days.spend), 0)::decimal(18, 2) AS early_spend, champion
FROM ad_days JOIN ad_id_month_roas USING (month_year, ad_id)
WHERE month_year >= '2025-01' AND day(date_start) <= 10
GROUP BY ALL
