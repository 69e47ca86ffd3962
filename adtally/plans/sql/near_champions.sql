-- uses: ad_id_month_roas
SELECT month_year, ad_id, spend, roas,
    CASE WHEN spend > 1000 THEN 'roas' WHEN purchase_value > 5.5 * spend THEN 'spend' ELSE 'both' END AS lacks
FROM ad_id_month_roas
WHERE NOT champion AND spend > 800 AND purchase_value > 4.4 * spend
