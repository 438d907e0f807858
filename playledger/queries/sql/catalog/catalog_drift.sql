WITH latest AS (
    SELECT * FROM ({{details}}) WHERE is_titled_game
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, response_id DESC) = 1
), compared AS (
    SELECT game_id, unnest(['title', 'publisher', 'price']) AS field,
           unnest([g.title, p.name, base_price_usd::VARCHAR]) AS warehouse_value,
           unnest([latest.title, publisher, price::VARCHAR]) AS store_value, response_id
    FROM games g JOIN latest ON appid = store_appid LEFT JOIN publishers p USING (publisher_id)
)
SELECT * FROM compared WHERE warehouse_value IS DISTINCT FROM store_value
