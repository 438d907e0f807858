WITH members AS ({{upsert_dimensions}})
SELECT game_id, appid AS store_appid, p.member_id AS publisher_id, d.member_id AS developer_id
FROM ({{new_apps}})
JOIN members p ON p.table_name = 'publishers' AND p.name = publisher
JOIN members d ON d.table_name = 'developers' AND d.name = developer
