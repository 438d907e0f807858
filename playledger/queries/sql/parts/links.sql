-- The distinct links whose game and genre exist.
SELECT DISTINCT game_id, name AS genre
FROM game_genres JOIN genres USING (genre_id) JOIN games USING (game_id)
