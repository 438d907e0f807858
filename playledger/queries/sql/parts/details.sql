-- One row per distinct details response; the app's fields are null unless it has a payload.
SELECT response_id, appid, fetched_at,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN app IS NULL THEN 'no_payload'
            ELSE 'ok' END AS state,
       app ->> '$.type' AS app_type,
       app ->> '$.name' AS name,
       app ->> '$.publishers[0]' AS first_publisher,
       app ->> '$.developers[0]' AS first_developer,
       app ->> '$.release_date.date' AS release_text,
       CAST(app ->> '$.price_overview.initial' AS BIGINT) AS price_cents,
       CASE WHEN app IS NOT NULL THEN coalesce(json_array_length(app, '$.genres'), 0) END::INT
           AS genre_entries,
       regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS title,
       coalesce(first_publisher, 'Unknown') AS publisher,
       coalesce(first_developer, 'Unknown') AS developer,
       coalesce(price_cents, 0) * 0.01 AS price,
       coalesce([g FOR g IN (app ->> '$.genres[*].description') IF g IS NOT NULL], []) AS genres,
       coalesce(app_type = 'game' AND title <> '', false) AS is_titled_game,
       length(title) <= 255 AND length(publisher) <= 150 AND length(developer) <= 150
           AND len([g FOR g IN genres IF length(g) > 100]) = 0 AND abs(price) < 100000000 AS fits
FROM (
    SELECT *,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           json_extract(document, '$."' || appid || '"') AS entry,
           CASE WHEN status < 400 AND (entry ->> '$.success') = 'true'
                     AND json_type(entry, '$.data') = 'OBJECT' THEN entry -> '$.data' END AS app
    FROM (SELECT DISTINCT * FROM app_details)
)
