-- uses: zeroed_ad_days
WITH RECURSIVE names AS (
    SELECT DISTINCT ad_id, account_id, nullif(upper(replace(trim(ad_name, ' '), 'ß', 'ss')), '') AS name
    FROM stored_ad_days
), links AS (
    SELECT DISTINCT one.ad_id AS relative, other.ad_id AS next
    FROM names AS one JOIN names AS other USING (account_id, name)
), reached AS (
    SELECT DISTINCT ad_id, ad_id AS relative FROM names
    UNION
    SELECT ad_id, next FROM reached JOIN links USING (relative)
), members AS (
    SELECT ad_id, min(relative) AS family_id FROM reached GROUP BY ad_id
), families AS (
    SELECT family_id, count(DISTINCT ad_id) AS family_ads, sum(spend)::decimal(18, 2) AS family_spend,
        sum(purchase_value) / nullif(sum(spend), 0) AS family_roas
    FROM members JOIN zeroed_ad_days USING (ad_id)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
