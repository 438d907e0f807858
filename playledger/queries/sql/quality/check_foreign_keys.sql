WITH held(table_name, column_name, missing_id) AS (
    SELECT 'games', unnest(['publisher_id', 'developer_id']), unnest([publisher_id, developer_id]) FROM games
    UNION ALL SELECT 'game_genres', unnest(['game_id', 'genre_id']), unnest([game_id, genre_id]) FROM game_genres
    UNION ALL SELECT 'game_sales', unnest(['game_id', 'platform_id', 'country_id']),
                     unnest([game_id, platform_id, country_id]) FROM game_sales
    UNION ALL SELECT 'sales_feed', unnest(['game_id', 'platform_id', 'country_id']),
                     unnest([game_id, platform_id, country_id]) FROM sales_feed
), parents(column_name, parent_table, ids) AS (
    SELECT 'publisher_id', 'publishers', list(publisher_id) FROM publishers
    UNION ALL SELECT 'developer_id', 'developers', list(developer_id) FROM developers
    UNION ALL SELECT 'game_id', 'games', list(game_id) FROM games
    UNION ALL SELECT 'genre_id', 'genres', list(genre_id) FROM genres
    UNION ALL SELECT 'platform_id', 'platforms', list(platform_id) FROM platforms
    UNION ALL SELECT 'country_id', 'countries', list(country_id) FROM countries
)
SELECT table_name, column_name, missing_id, parent_table, count(*) AS orphan_rows
FROM held
ANTI JOIN (SELECT column_name, unnest(ids) AS missing_id FROM parents) USING (column_name, missing_id)
JOIN (SELECT column_name, parent_table FROM parents) USING (column_name)
WHERE missing_id IS NOT NULL
GROUP BY ALL
