-- uses: zeroed_ad_days
SELECT if(age >= 0, age // 7, NULL)::int AS age_week, count(DISTINCT ad_id) AS ads, count(*) AS ad_days,
    sum(impressions)::bigint AS impressions, sum(spend)::decimal(18, 2) AS spend,
    sum(purchase_value) / nullif(sum(spend), 0) AS roas,
    100 * sum(clicks) / nullif(sum(impressions), 0) AS cvr,
    100 * sum(video_watched_actions) / nullif(sum(impressions), 0) AS view_rate
FROM (SELECT *, date_start - min(ad_created_time) OVER (PARTITION BY ad_id) AS age FROM zeroed_ad_days)
GROUP BY age_week
