WITH sales AS (
    SELECT 'before' AS stage, * EXCLUDE (sale_id) FROM game_sales
    UNION ALL SELECT 'after', * EXCLUDE (line_id) FROM ({{sound_lines}})
), shown(stage, object_name, units, revenue) AS (
    SELECT stage, 'game_sales', units_sold, revenue_usd FROM sales
    UNION ALL SELECT stage, 'vw_executive_summary', units_sold, revenue_usd
    FROM sales JOIN games USING (game_id) JOIN publishers USING (publisher_id)
    JOIN platforms USING (platform_id) JOIN countries USING (country_id)
    UNION ALL SELECT stage, 'vw_platform_performance', sum(units_sold), sum(revenue_usd)
    FROM sales JOIN platforms USING (platform_id)
    GROUP BY stage, name, date_trunc('quarter', sale_date)
    UNION ALL SELECT stage, 'vw_genre_revenue', sum(units_sold), sum(revenue_usd)
    FROM sales JOIN ({{links}}) USING (game_id) GROUP BY stage, genre
), objects(object_name, object_type, fixed_rows) AS (
    SELECT table_name, 'table', if(table_name = 'game_sales', NULL, row_count) FROM ({{table_sizes}})
    UNION ALL SELECT unnest(['vw_executive_summary', 'vw_platform_performance', 'vw_genre_revenue']),
        'view', NULL
)
SELECT stage, object_name, object_type, coalesce(fixed_rows, count(units)) AS row_count,
       sum(units)::BIGINT AS total_units, sum(revenue)::DECIMAL(24, 2) AS total_revenue
FROM (SELECT *, unnest(['before', 'after']) AS stage FROM objects)
LEFT JOIN shown USING (stage, object_name)
GROUP BY stage, object_name, object_type, fixed_rows
