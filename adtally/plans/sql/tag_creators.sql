-- uses: name_tags
SELECT DISTINCT adset_id, adset_name, creator_1, creator_2 FROM stored_ad_days LEFT JOIN name_tags USING (adset_name)
