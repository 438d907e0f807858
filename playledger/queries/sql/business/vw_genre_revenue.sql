SELECT genre, sum(revenue_usd)::DECIMAL(24, 2) AS revenue_usd, sum(units_sold)::BIGINT AS units_sold
FROM game_sales JOIN ({{links}}) USING (game_id) GROUP BY genre
