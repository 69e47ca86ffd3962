-- The ad-months by ad id, with each month as a running number.
-- uses: ad_id_month_roas
SELECT *, month_year[:4]::int * 12 + month_year[6:]::int AS month_no FROM ad_id_month_roas
