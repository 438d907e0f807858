SELECT date_trunc('month', sale_date)::DATE AS month, count(*) AS row_count,
       count(DISTINCT game_id) AS games, min(sale_date) AS first_date, max(sale_date) AS last_date,
       min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id,
       sum(units_sold)::BIGINT AS units_sold, sum(revenue_usd)::DECIMAL(24, 2) AS revenue_usd
FROM game_sales GROUP BY ALL
