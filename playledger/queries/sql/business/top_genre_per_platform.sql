SELECT platform, genre, sum(revenue_usd)::DECIMAL(24, 2) AS revenue
FROM ({{wide_sales}}) JOIN ({{links}}) USING (game_id)
WHERE platform IS NOT NULL GROUP BY platform, genre
QUALIFY revenue = max(revenue) OVER (PARTITION BY platform)
ORDER BY revenue DESC, platform, genre
