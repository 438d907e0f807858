WITH dated AS (
    SELECT game_id, unnest(['release_date', 'created_at']) AS date_column,
           unnest([release_date, created_at::DATE]) AS calendar_date
    FROM games
), days AS (
    SELECT date_column,
           unnest(generate_series(make_date(year(min(calendar_date)), 1, 1),
                                  make_date(year(max(calendar_date)), 12, 31), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM dated GROUP BY date_column
)
SELECT date_column, calendar_date, year(calendar_date)::INT AS year,
       quarter(calendar_date)::INT AS quarter_number, 'Qtr ' || quarter(calendar_date) AS quarter,
       month(calendar_date)::INT AS month_number,
       {{month_names}}[month(calendar_date)] AS month_name,
       day(calendar_date)::INT AS day, count(game_id) AS games
FROM days LEFT JOIN dated USING (date_column, calendar_date)
GROUP BY date_column, calendar_date
