-- uses: ad_dates
SELECT ad_id, today.date_start, today.spend::decimal(18, 2) AS spend, count(*) AS history_dates,
    median(past.spend::decimal(24, 3))::double AS usual_spend, today.spend / usual_spend AS factor
FROM ad_dates AS today JOIN ad_dates AS past USING (ad_id)
WHERE today.date_start - past.date_start BETWEEN 1 AND 14
GROUP BY ad_id, today.date_start, today.spend
HAVING history_dates >= 7 AND usual_spend > 0 AND today.spend::decimal(24, 3) > 3 * median(past.spend::decimal(24, 3))
