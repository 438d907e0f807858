WITH cells AS (
    SELECT table_name, column_name, cell FROM ({{cells}})
    UNION ALL
    SELECT 'sales_feed', column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (reported_at))::VARCHAR FROM sales_feed)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
), rules AS (
    SELECT table_name, unnest(names) AS column_name, rule, bound
    FROM (VALUES
        ('publishers', ['publisher_id', 'name'], 'not_null', NULL),
        ('developers', ['developer_id', 'name'], 'not_null', NULL),
        ('genres', ['genre_id', 'name'], 'not_null', NULL),
        ('platforms', ['platform_id', 'name'], 'not_null', NULL),
        ('countries', ['country_id', 'name'], 'not_null', NULL),
        ('games', ['game_id', 'title'], 'not_null', NULL),
        ('game_genres', ['game_id', 'genre_id'], 'not_null', NULL),
        ('game_sales', ['sale_id', 'game_id', 'platform_id', 'country_id', 'sale_date', 'units_sold',
                        'revenue_usd'], 'not_null', NULL),
        ('sales_feed', ['game_id', 'platform_id', 'country_id', 'sale_date', 'units_sold',
                        'revenue_usd'], 'not_null', NULL),
        ('games', ['title'], 'max_length', 255),
        ('publishers', ['name'], 'max_length', 150),
        ('publishers', ['country'], 'max_length', 100),
        ('developers', ['name'], 'max_length', 150),
        ('developers', ['country'], 'max_length', 100),
        ('genres', ['name'], 'max_length', 100),
        ('platforms', ['name', 'company'], 'max_length', 100),
        ('countries', ['name'], 'max_length', 100),
        ('countries', ['iso_code'], 'max_length', 2),
        ('countries', ['region'], 'max_length', 50),
        ('game_sales', ['units_sold', 'revenue_usd'], 'non_negative', NULL),
        ('sales_feed', ['units_sold', 'revenue_usd'], 'non_negative', NULL),
        ('sales_feed', ['units_sold', 'revenue_usd'], 'range', NULL)
    ) AS listed(table_name, names, rule, bound)
)
SELECT table_name, column_name, rule, count(cells.table_name) AS checked_rows,
       count(cells.table_name) FILTER (CASE
           WHEN rule = 'not_null' THEN cell IS NULL
           WHEN rule = 'max_length' THEN length(cell) > bound
           WHEN rule = 'non_negative' THEN cell LIKE '-%'
           WHEN column_name = 'units_sold' THEN cell IS NOT NULL AND try_cast(cell AS INT) IS NULL
           ELSE abs(cell::DECIMAL(18, 2)) >= 1000000000000 END) AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3
