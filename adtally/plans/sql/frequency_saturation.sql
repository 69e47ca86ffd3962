-- uses: zeroed_ad_days
SELECT account_id, if(frequency > 0, frequency - frequency % 0.25, NULL)::decimal(18, 2) AS band,
    count(DISTINCT date_start) AS dates, count(*) AS ad_days,
    sum(ads.impressions)::bigint AS impressions, sum(spend)::decimal(18, 2) AS spend,
    100 * sum(clicks) / nullif(sum(ads.impressions), 0) AS cvr,
    sum(purchase_value) / nullif(sum(spend), 0) AS roas,
    sum(spend) / nullif(sum(purchases), 0) AS cpa
FROM zeroed_ad_days AS ads LEFT JOIN stored_account_days USING (account_id, date_start)
GROUP BY account_id, band
