WITH added AS (
    SELECT table_name FROM ({{upsert_dimensions}}) WHERE is_new
    UNION ALL SELECT 'games' FROM ({{new_apps}})
    UNION ALL SELECT 'game_genres' FROM ({{build_genre_bridge}}) ANTI JOIN game_genres USING (game_id, genre_id)
    UNION ALL BY NAME SELECT 'game_sales' AS table_name, units_sold, revenue_usd FROM ({{sound_lines}})
)
SELECT s.table_name,
       if(s.table_name = 'game_sales', 0, s.row_count) + count(added.table_name) AS row_count,
       count(added.table_name) AS rows_added,
       sum(units_sold)::BIGINT AS total_units, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue
FROM ({{table_sizes}}) s LEFT JOIN added ON added.table_name = s.table_name
GROUP BY s.table_name, s.row_count
