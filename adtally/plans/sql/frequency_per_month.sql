-- uses: account_days
SELECT month_year, account_days,
    ((2 * f + sign(f) * n) // nullif(2 * n, 0) * 0.0001)::decimal(18, 4) AS avg_frequency, avg_reach
FROM (
    SELECT month_year, count(*) AS account_days, (sum(frequency) * 10000)::hugeint AS f, count(frequency) AS n,
        sum(reach)::bigint AS avg_reach
    FROM account_days
    GROUP BY ALL
)
