-- uses: ad_days=load_ad_days, ad_id_month_roas
SELECT * EXCLUDE (champion) FROM ad_id_month_roas WHERE champion
