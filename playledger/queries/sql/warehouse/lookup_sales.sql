WITH sales AS (
    FROM game_sales
    UNION ALL
    SELECT row_number() OVER (ORDER BY line_id) + (SELECT coalesce(max(sale_id), 0) FROM game_sales),
           * EXCLUDE (line_id)
    FROM ({{sound_lines}})
), in_season AS (
    FROM sales WHERE sale_date BETWEEN '2024-11-15' AND '2024-12-31'
), titled AS (
    SELECT game_id FROM games WHERE title = 'Lanterns of Velmorra'
)
SELECT 'date' AS lookup, * FROM in_season
UNION ALL SELECT 'game', * FROM sales WHERE game_id IN (FROM titled)
UNION ALL SELECT 'date_game', * FROM in_season WHERE game_id IN (FROM titled)
UNION ALL SELECT 'platform', * FROM sales
    WHERE platform_id IN (SELECT platform_id FROM platforms WHERE name = 'OLDCART')
UNION ALL SELECT 'country', * FROM sales
    WHERE country_id IN (SELECT country_id FROM countries WHERE name = 'Jorrundal')
