-- The observations of the creator lift model: an account, its creators and the outcome.
-- uses: zeroed_ad_days, name_tags
SELECT account_id, list_filter([creator_1, creator_2], lambda creator: creator IS NOT NULL) AS creators,
    ln(1 + sum(purchase_value) / sum(spend)) AS y
FROM zeroed_ad_days LEFT JOIN name_tags USING (adset_name)
GROUP BY ad_id, account_id, creator_1, creator_2
HAVING sum(spend) > 0 AND sum(purchase_value) >= 0
