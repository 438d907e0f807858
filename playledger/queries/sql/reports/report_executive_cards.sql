SELECT {{revenue_and_units}},
       (SELECT count(DISTINCT title) FROM games) AS total_games,
       (SELECT count(DISTINCT name) FROM platforms) AS total_platforms
FROM game_sales
