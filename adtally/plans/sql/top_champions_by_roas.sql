-- uses: ranked_champions
SELECT row_number() OVER (ORDER BY standing)::int AS place,
    ad_name, campaign_name, roas, spend, cpa, hook_rate, hold_rate, cost_per_hook, outbound_ctr
FROM ranked_champions
WHERE month_year = '2025-03'
QUALIFY place <= 10
