-- uses: champion_ads
SELECT * FROM champion_ads WHERE month_year = '2025-03'
