WITH apps AS ({{new_apps}}),
existing AS (
    SELECT 'publishers' AS table_name, publisher_id AS member_id, name, country FROM publishers
    UNION ALL SELECT 'developers', developer_id, name, country FROM developers
    UNION ALL SELECT 'genres', genre_id, name, NULL FROM genres
), offers AS (
    SELECT 'publishers' AS table_name, publisher AS name, appid, 1 AS place FROM apps
    UNION ALL SELECT 'developers', developer, appid, 1 FROM apps
    UNION ALL SELECT 'genres', unnest(genres), appid, generate_subscripts(genres, 1) FROM apps
)
SELECT *, false AS is_new FROM existing
UNION ALL
SELECT table_name,
       (SELECT coalesce(max(member_id), 0) FROM existing WHERE table_name = offers.table_name)
           + row_number() OVER (PARTITION BY table_name ORDER BY min([appid, place])),
       name, NULL, true
FROM offers ANTI JOIN existing USING (table_name, name)
GROUP BY table_name, name
