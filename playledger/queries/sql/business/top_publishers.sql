SELECT publisher, count(DISTINCT game_id) AS games_published, {{units_and_revenue}},
       {{revenue_per_game}} AS avg_revenue_per_game
FROM ({{wide_sales}}) WHERE publisher IS NOT NULL GROUP BY publisher
ORDER BY total_revenue DESC, publisher LIMIT 20
