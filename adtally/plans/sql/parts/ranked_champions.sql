-- All champions, numbered by falling return and then by identity.
-- uses: champion_ads
SELECT *, row_number() OVER (
    ORDER BY (purchase_value::decimal(24, 2) * 100)::hugeint * 10000000000000000000
             // (spend::decimal(24, 2) * 100)::hugeint DESC,
        ad_id, ad_name NULLS FIRST, adset_id NULLS FIRST, adset_name NULLS FIRST,
        campaign_id NULLS FIRST, campaign_name NULLS FIRST, account_id NULLS FIRST
) AS standing
FROM champion_ads
