WITH keys AS (
    SELECT 'publishers' AS table_name, 'publisher_id' AS key_name, list(publisher_id::VARCHAR) AS found FROM publishers
    UNION ALL SELECT 'publishers', 'name', list(name) FROM publishers
    UNION ALL SELECT 'developers', 'developer_id', list(developer_id::VARCHAR) FROM developers
    UNION ALL SELECT 'developers', 'name', list(name) FROM developers
    UNION ALL SELECT 'genres', 'genre_id', list(genre_id::VARCHAR) FROM genres
    UNION ALL SELECT 'genres', 'name', list(name) FROM genres
    UNION ALL SELECT 'platforms', 'platform_id', list(platform_id::VARCHAR) FROM platforms
    UNION ALL SELECT 'platforms', 'name', list(name) FROM platforms
    UNION ALL SELECT 'countries', 'country_id', list(country_id::VARCHAR) FROM countries
    UNION ALL SELECT 'countries', 'name', list(name) FROM countries
    UNION ALL SELECT 'games', 'game_id', list(game_id::VARCHAR) FROM games
    UNION ALL SELECT 'games', 'store_appid', list(store_appid::VARCHAR) FROM games
    UNION ALL SELECT 'game_genres', 'game_id,genre_id', list(game_id || ',' || genre_id) FROM game_genres
    UNION ALL SELECT 'game_sales', 'sale_id', list(sale_id::VARCHAR) FROM game_sales
    UNION ALL SELECT 'sales_feed', 'line_id', list(line_id::VARCHAR) FROM sales_feed
    UNION ALL SELECT 'app_details', 'response_id', list(response_id::VARCHAR) FROM app_details
    UNION ALL SELECT 'app_details', 'appid', list(appid::VARCHAR) FROM app_details
    UNION ALL SELECT 'app_reviews', 'response_id', list(response_id::VARCHAR) FROM app_reviews
    UNION ALL SELECT 'app_reviews', 'appid', list(appid::VARCHAR) FROM app_reviews
), counts AS (
    SELECT table_name, key_name, count(key_value) AS sharing
    FROM (SELECT table_name, key_name, unnest(list_append(found, NULL)) AS key_value FROM keys)
    GROUP BY table_name, key_name, key_value
)
SELECT table_name, key_name, sum(sharing)::BIGINT AS checked_rows,
       count(*) FILTER (sharing > 1) AS repeated_keys,
       sum(greatest(sharing - 1, 0))::BIGINT AS surplus_rows, max(sharing) AS most_rows
FROM counts GROUP BY ALL
