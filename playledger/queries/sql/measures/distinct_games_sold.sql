SELECT country, if(year IS NULL, NULL, s.month) AS month, count(DISTINCT game_id) AS distinct_games_sold
FROM ({{wide_sales}}) s GROUP BY 1, 2
