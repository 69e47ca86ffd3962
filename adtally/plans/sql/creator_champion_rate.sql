-- uses: ad_id_month_roas, name_tags
WITH last_names AS (
    SELECT month_year, ad_id, adset_name FROM ad_days
    QUALIFY row_number() OVER (PARTITION BY month_year, ad_id ORDER BY date_start DESC, date_stop DESC) = 1
), credited AS (
    SELECT ad_id, champion, unnest([creator_1, creator_2]) AS creator
    FROM ad_id_month_roas JOIN last_names USING (month_year, ad_id) JOIN name_tags USING (adset_name)
)
SELECT creator, count(DISTINCT ad_id) AS ads, count(ad_id) AS ad_months,
    count(*) FILTER (champion) AS champion_months, count(DISTINCT ad_id) FILTER (champion) AS champion_ad_ids,
    champion_ad_ids / nullif(ads, 0) AS hit_rate
FROM (SELECT DISTINCT coalesce(creator, alias) AS creator FROM creator_roster) LEFT JOIN credited USING (creator)
GROUP BY creator
