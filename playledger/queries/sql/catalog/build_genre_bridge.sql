SELECT DISTINCT appid AS store_appid, game_id, genre, member_id AS genre_id
FROM (SELECT appid, game_id, unnest(genres) AS genre FROM ({{new_apps}}))
JOIN ({{upsert_dimensions}}) ON table_name = 'genres' AND name = genre
