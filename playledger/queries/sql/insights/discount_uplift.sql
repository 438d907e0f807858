WITH priced AS (
    SELECT game_sales.*, name AS platform, units_sold * (100 * base_price_usd)::HUGEINT AS list_cents,
           list_cents - (100 * revenue_usd)::HUGEINT AS forgone_cents,
           ((200 * greatest(forgone_cents, 0) + list_cents) // (2 * list_cents))::INT AS discount_pct
    FROM game_sales JOIN games USING (game_id) JOIN platforms USING (platform_id)
    WHERE units_sold > 0 AND base_price_usd > 0
), compared AS (
    SELECT *, avg(if(discount_pct = 0, units_sold, NULL)) OVER peers AS peer_units,
           avg(if(discount_pct = 0, revenue_usd, NULL)) OVER peers AS peer_revenue
    FROM priced WINDOW peers AS (PARTITION BY game_id, platform_id, date_trunc('month', sale_date))
)
SELECT platform, discount_pct, count(*) AS sale_rows, sum(units_sold)::BIGINT AS total_units,
       (sum(forgone_cents)::DECIMAL(30, 0) * 0.01)::DECIMAL(24, 2) AS revenue_forgone,
       count(peer_units) AS compared_rows,
       sum(units_sold) FILTER (peer_units IS NOT NULL) / sum(peer_units) AS unit_lift,
       sum(revenue_usd) FILTER (peer_units IS NOT NULL) / sum(peer_revenue) AS revenue_lift
FROM compared WHERE discount_pct > 0 GROUP BY ALL
