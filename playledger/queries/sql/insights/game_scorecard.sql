WITH cards AS (
    SELECT game_id, title, count(DISTINCT platform_id) AS platforms, count(DISTINCT country_id) AS countries,
           coalesce(sum(units_sold), 0)::BIGINT AS total_units,
           coalesce(sum(revenue_usd), 0)::DECIMAL(24, 2) AS total_revenue,
           min(sale_date) AS first_sale, max(sale_date) AS last_sale
    FROM games LEFT JOIN game_sales USING (game_id) GROUP BY ALL
)
SELECT game_id, title, genres, cards.* EXCLUDE (game_id, title), rank() OVER richest AS revenue_rank,
       sum(total_revenue) OVER richest / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM cards
LEFT JOIN (SELECT game_id, string_agg(genre, ', ' ORDER BY genre) AS genres
           FROM ({{links}}) GROUP BY game_id) USING (game_id)
WINDOW richest AS (ORDER BY total_revenue DESC)
