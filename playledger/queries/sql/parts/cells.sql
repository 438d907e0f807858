-- Every value of the warehouse as text, with its row's place in key order.
SELECT *
FROM (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT 'publishers' AS table_name, row_number() OVER (ORDER BY publisher_id) AS place, *
        FROM publishers
        UNION ALL BY NAME
        SELECT 'developers' AS table_name, row_number() OVER (ORDER BY developer_id) AS place, *
        FROM developers
        UNION ALL BY NAME
        SELECT 'genres' AS table_name, row_number() OVER (ORDER BY genre_id) AS place, *
        FROM genres
        UNION ALL BY NAME
        SELECT 'platforms' AS table_name, row_number() OVER (ORDER BY platform_id) AS place, *
        FROM platforms
        UNION ALL BY NAME
        SELECT 'countries' AS table_name, row_number() OVER (ORDER BY country_id) AS place, *
        FROM countries
        UNION ALL BY NAME
        SELECT 'games' AS table_name, row_number() OVER (ORDER BY game_id) AS place, *
        FROM games
        UNION ALL BY NAME
        SELECT 'game_genres' AS table_name, row_number() OVER (ORDER BY game_id, genre_id) AS place, *
        FROM game_genres
        UNION ALL BY NAME
        SELECT 'game_sales' AS table_name, row_number() OVER (ORDER BY sale_id) AS place, *
        FROM game_sales
    )
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, place))))
JOIN ({{columns}}) USING (table_name, column_name)
