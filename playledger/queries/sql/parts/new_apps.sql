-- The loadable apps that the catalog lacks, with the game ids that they get.
SELECT *, (SELECT coalesce(max(game_id), 0) FROM games) + row_number() OVER (ORDER BY appid) AS game_id
FROM ({{loadable_apps}}) a
WHERE NOT EXISTS (SELECT 1 FROM games WHERE store_appid = a.appid)
