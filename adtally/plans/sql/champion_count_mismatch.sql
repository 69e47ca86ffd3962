-- uses: champion_ads, ad_id_month_roas
SELECT month_year, ad_id, identities, coalesce(listings, 0) AS listed, champion::bigint AS counted, spend, roas
FROM ad_id_month_roas
JOIN (SELECT month_year, ad_id, count(*) AS identities FROM ad_month_metrics GROUP BY ALL) USING (month_year, ad_id)
LEFT JOIN (SELECT month_year, ad_id, count(*) AS listings FROM champion_ads GROUP BY ALL) USING (month_year, ad_id)
WHERE listed <> counted
