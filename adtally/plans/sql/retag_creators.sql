-- uses: load_ad_days, loaded_ad_rows, alias_matches
WITH earlier AS (
    SELECT adset_name, list(creator ORDER BY priority) AS tags
    FROM alias_matches
    WHERE priority IN (SELECT min(priority) FROM creator_roster GROUP BY coalesce(creator, alias))
    GROUP BY adset_name
)
SELECT ads.month_year, creator_1, creator_2, count(*) AS ad_rows, count(run_id) AS loaded_rows,
    count(*) FILTER (
        run_id IS NULL AND (tags[1] IS DISTINCT FROM creator_1 OR tags[2] IS DISTINCT FROM creator_2)
    ) AS retagged_rows,
    coalesce(sum(ads.spend), 0)::decimal(18, 2) AS spend
FROM load_ad_days AS ads
LEFT JOIN earlier USING (adset_name)
LEFT JOIN loaded_ad_rows USING (ad_id, date_start, date_stop)
GROUP BY ALL
