WITH seen AS (
    SELECT appid, response_id, fetched_at, title, publisher, coalesce(d.price_cents, 0) AS cents,
           row(title, publisher, cents) AS shown
    FROM ({{details}}) d WHERE is_titled_game
), marked AS (
    SELECT *, shown IS DISTINCT FROM lag(shown)
               OVER (PARTITION BY appid ORDER BY fetched_at, response_id) AS opens
    FROM seen
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY appid ORDER BY fetched_at, response_id))::INT
               AS version_no
    FROM marked
), versions AS (
    SELECT appid, version_no, title, publisher, cents AS price_cents, count(*) AS responses,
           min(fetched_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT versions.*, lead(valid_from) OVER (PARTITION BY appid ORDER BY version_no) AS valid_to, game_id
FROM versions LEFT JOIN games ON appid = store_appid
