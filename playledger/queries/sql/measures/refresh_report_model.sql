WITH days AS (
    SELECT 'sale_calendar' AS table_name, calendar_date FROM ({{date_dimension}})
    UNION ALL SELECT split_part(date_column, '_', 1) || '_calendar', calendar_date FROM ({{auto_date_hierarchy}})
)
SELECT table_name, count(calendar_date) AS row_count, min(calendar_date) AS first_date,
       max(calendar_date) AS last_date
FROM (SELECT unnest(['sale_calendar', 'release_calendar', 'created_calendar']) AS table_name)
LEFT JOIN days USING (table_name) GROUP BY ALL
UNION ALL BY NAME
SELECT *, if(table_name = 'game_sales', (SELECT sum(revenue_usd) FROM game_sales), NULL)::DECIMAL(24, 2)
              AS revenue_usd,
       if(table_name = 'games', (SELECT count(*) FROM games WHERE is_indie), NULL) AS indie_rows
FROM ({{table_sizes}})
UNION ALL BY NAME
SELECT 'vw_genre_revenue' AS table_name, count(*) AS row_count, sum(revenue_usd)::DECIMAL(24, 2) AS revenue_usd
FROM ({{vw_genre_revenue}})
