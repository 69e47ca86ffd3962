-- Tries every factor at which a campaign meets a limit, and interpolates between the two around the target.
-- uses: zeroed_ad_days
WITH campaigns AS (
    SELECT account_id, campaign_id, sum(columns(['spend', 'purchase_value']))::decimal(18, 2)
    FROM zeroed_ad_days
    WHERE month_year = '2025-03' AND account_id IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(spend) > 0 AND sum(purchase_value) > 0
), trials AS (
    SELECT account_id, factor,
        sum(least(greatest(purchase_value * factor, spend / 2), spend * 2.0::double) - spend) AS excess
    FROM (SELECT DISTINCT account_id, spend / purchase_value * unnest([0.5, 2]) AS factor FROM campaigns)
    JOIN campaigns USING (account_id)
    GROUP BY ALL
), brackets AS (
    SELECT account_id,
        max(factor) FILTER (excess < 0) AS low, arg_max(excess, factor) FILTER (excess < 0) AS below,
        min(factor) FILTER (excess >= 0) AS high, arg_min(excess, factor) FILTER (excess >= 0) AS above
    FROM trials
    GROUP BY account_id
)
SELECT campaigns.*,
    least(greatest(purchase_value * (low - below * (high - low) / (above - below)), spend / 2),
          spend * 2.0::double) AS budget
FROM campaigns JOIN brackets USING (account_id)
