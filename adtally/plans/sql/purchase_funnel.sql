-- uses: first_actions
WITH steps AS (
    SELECT ad_rows.month_year, campaign_id,
        sum(if(action_type = 'link_click', trunc(amount), 0))::bigint AS link_clicks,
        sum(if(action_type = 'landing_page_view', trunc(amount), 0))::bigint AS landings,
        sum(if(action_type = 'add_to_cart', trunc(amount), 0))::bigint AS carts,
        sum(if(action_type = 'initiate_checkout', trunc(amount), 0))::bigint AS checkouts,
        sum(if(action_type = 'purchase', trunc(amount), 0))::bigint AS purchases
    FROM ad_rows LEFT JOIN (SELECT * FROM first_actions WHERE kind = 'count') USING (run_id, page, pos)
    WHERE recency = 1
    GROUP BY ALL
)
SELECT *, 100 * landings / nullif(link_clicks, 0) AS landing_rate, 100 * carts / nullif(landings, 0) AS cart_rate,
    100 * checkouts / nullif(carts, 0) AS checkout_rate, 100 * purchases / nullif(checkouts, 0) AS close_rate,
    100 * purchases / nullif(link_clicks, 0) AS conversion_rate
FROM steps
