SELECT 'publishers' AS table_name, count(*) AS row_count FROM publishers
UNION ALL SELECT 'developers', count(*) FROM developers
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'platforms', count(*) FROM platforms
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'game_genres', count(*) FROM game_genres
UNION ALL SELECT 'game_sales', count(*) FROM game_sales
