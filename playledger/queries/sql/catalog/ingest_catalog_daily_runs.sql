WITH days AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date, count(DISTINCT appid) AS apps
    FROM app_details GROUP BY ALL
), loads AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date, appid FROM ({{new_apps}})
), runs AS (
    SELECT run_date, apps, count(appid) AS inserted,
           (sum(count(appid)) OVER (ORDER BY run_date))::BIGINT AS so_far
    FROM days LEFT JOIN loads USING (run_date) GROUP BY run_date, apps
)
SELECT run_date, apps, inserted, apps - inserted AS skipped,
       (SELECT count(*) FROM games) + so_far AS games_after,
       coalesce((SELECT max(game_id) FROM games) + so_far, nullif(so_far, 0)) AS last_game_id
FROM runs
