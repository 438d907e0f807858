WITH staged AS (
    SELECT *, CASE WHEN state <> 'ok' THEN 1
                   WHEN app_type IS DISTINCT FROM 'game' THEN 2
                   WHEN NOT is_titled_game THEN 3
                   WHEN appid IN (SELECT store_appid FROM games) THEN 4
                   WHEN NOT fits THEN 5 ELSE 6 END AS stage
    FROM ({{details}})
)
SELECT appid, row_number() OVER (ORDER BY appid) AS position, count(*) AS responses,
       ['no_payload', 'not_a_game', 'blank_title', 'already_loaded', 'too_large', 'inserted'][max(stage)]
           AS outcome,
       first(response_id ORDER BY stage DESC, fetched_at, response_id) AS response_id
FROM staged GROUP BY appid
