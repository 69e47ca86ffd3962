-- uses: numbered_ad_months
WITH months AS (
    SELECT month_year, month_no, count(*) AS ads, coalesce(list(ad_id) FILTER (champion), []) AS champions
    FROM numbered_ad_months
    GROUP BY ALL
)
SELECT now.month_year, now.ads, len(now.champions) AS champion_count,
    len(list_intersect(now.champions, coalesce(past.champions, []))) AS kept_count,
    champion_count - kept_count AS new_count,
    coalesce(len(past.champions), 0) - kept_count AS lost_count
FROM months AS now LEFT JOIN months AS past ON past.month_no = now.month_no - 1
