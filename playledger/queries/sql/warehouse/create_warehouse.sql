WITH members AS (
    SELECT 'platforms' AS table_name, platform_id AS given_id, name FROM platforms
    UNION ALL SELECT 'countries', country_id, name FROM countries
    UNION ALL SELECT 'genres', genre_id, name FROM genres
), layouts AS (
    SELECT table_name, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
    FROM ({{columns}}) GROUP BY ALL
)
SELECT table_name,
       nullif(count(given_id) OVER (PARTITION BY table_name ORDER BY given_id), 0) AS member_id,
       name, column_names
FROM layouts LEFT JOIN members USING (table_name)
