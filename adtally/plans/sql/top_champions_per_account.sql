-- uses: ranked_champions
SELECT account_id, month_year,
    row_number() OVER (PARTITION BY account_id, month_year ORDER BY standing)::int AS place,
    ad_id, ad_name, campaign_name, spend, roas, cpa
FROM ranked_champions
QUALIFY place <= 10
