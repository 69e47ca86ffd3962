-- uses: ad_days=load_ad_days, account_days=load_account_days, refresh_monthly_summary
SELECT month_year,
    coalesce(ad_rows, 0) AS ad_rows,
    coalesce(ad_spend, 0)::decimal(18, 2) AS ad_spend,
    coalesce(account_rows, 0) AS account_rows,
    coalesce(account_reach, 0)::bigint AS account_reach,
    total_spend AS summary_spend, avg_reach AS summary_reach, champion_ads_count
FROM refresh_monthly_summary
FULL JOIN (
    SELECT month_year, count(*) AS ad_rows, sum(spend) AS ad_spend FROM ad_days GROUP BY ALL
) USING (month_year)
FULL JOIN (
    SELECT month_year, count(*) AS account_rows, sum(reach) AS account_reach FROM account_days GROUP BY ALL
) USING (month_year)
