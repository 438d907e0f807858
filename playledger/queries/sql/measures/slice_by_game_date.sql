WITH dated AS (
    SELECT game_id, units_sold, revenue_usd, unnest(['release_date', 'created_at']) AS date_column,
           unnest([release_date, created_at::DATE]) AS day
    FROM ({{wide_sales}})
)
SELECT date_column, level, date_trunc(level, day)::DATE AS period_start,
       {{base_measures}}
FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS level FROM dated) GROUP BY ALL
