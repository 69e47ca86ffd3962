-- The limits between which an account's unduplicated monthly reach must lie.
-- uses: account_days
SELECT account_id, month_year, count(*) AS reach_days, sum(reach)::bigint AS summed_reach,
    max(reach) AS peak_daily_reach
FROM account_days
WHERE reach > 0
GROUP BY ALL
