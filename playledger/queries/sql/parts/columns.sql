-- The warehouse's columns, with each table's place in the load order.
SELECT list_position(['publishers', 'developers', 'genres', 'platforms', 'countries', 'games',
                      'game_genres', 'game_sales'], table_name) AS table_no,
       table_name, column_name, ordinal_position, data_type
FROM information_schema.columns
WHERE table_no IS NOT NULL
