WITH chosen AS (SELECT * FROM ({{links}}) WHERE genre IN ('Brawler', 'Arena Shooter', 'Indie')),
counted AS (
    SELECT * FROM ({{wide_sales}}) JOIN chosen USING (game_id)
    UNION ALL BY NAME SELECT * FROM ({{wide_sales}}) SEMI JOIN chosen USING (game_id)
)
SELECT platform, genre,
       {{base_measures}}
FROM counted GROUP BY ALL
