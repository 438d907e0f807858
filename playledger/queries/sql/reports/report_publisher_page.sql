SELECT name AS publisher, count(DISTINCT title) AS titles, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue
FROM games FULL JOIN game_sales USING (game_id) LEFT JOIN publishers USING (publisher_id)
GROUP BY name
