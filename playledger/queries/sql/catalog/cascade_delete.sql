WITH doomed AS (SELECT genre_id FROM genres WHERE name IN ('Kart', 'Athletics', 'Pinball')),
requested AS (
    SELECT game_id,
           (SELECT count(*) FROM game_sales WHERE game_id = g.game_id) AS sales,
           (SELECT count(*) FROM game_genres ANTI JOIN doomed USING (genre_id) WHERE game_id = g.game_id)
               AS links
    FROM games g WHERE positive_review_pct IS NULL OR positive_review_pct < 70
)
SELECT 'games' AS table_name, game_id AS member_id, if(sales > 0, 'refused', 'deleted') AS outcome,
       sales AS blocking_sales, if(sales > 0, 0, links) AS links_removed,
       if(sales > 0, links, 0) AS links_left
FROM requested
UNION ALL
SELECT 'genres', genre_id, 'deleted', 0, count(game_id), 0
FROM doomed LEFT JOIN game_genres USING (genre_id) GROUP BY genre_id
