-- uses: zeroed_ad_days
WITH campaigns AS (
    SELECT account_id, campaign_id, date_trunc('month', date_start) AS month,
        sum(purchase_value) / sum(spend) AS r, sum(spend) AS spend
    FROM zeroed_ad_days
    GROUP BY ALL
    HAVING sum(spend) > 0
), weighted AS (
    SELECT *, spend / sum(spend) OVER (PARTITION BY account_id, month) AS w FROM campaigns
), paired AS (
    SELECT coalesce(now.account_id, past.account_id) AS account_id,
        strftime(coalesce(now.month, past.month + INTERVAL 1 MONTH), '%Y-%m') AS month_year,
        now.r, now.w, past.r AS r0, past.w AS w0
    FROM weighted AS now
    FULL JOIN weighted AS past
        ON now.month = past.month + INTERVAL 1 MONTH
        AND now.account_id IS NOT DISTINCT FROM past.account_id
        AND now.campaign_id IS NOT DISTINCT FROM past.campaign_id
)
SELECT account_id, month_year, count(w * w0) AS shared_campaigns, sum(w * r) AS roas, sum(w0 * r0) AS prev_roas,
    coalesce(sum(w0 * (r - r0)), 0) AS rate_effect,
    coalesce(sum((w - w0) * r), 0) AS mix_effect,
    sum(CASE WHEN w0 IS NULL THEN w * r WHEN w IS NULL THEN -w0 * r0 ELSE 0 END) AS turnover_effect
FROM paired
GROUP BY account_id, month_year
HAVING count(w) > 0 AND count(w0) > 0
