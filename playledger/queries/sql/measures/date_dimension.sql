SELECT day::DATE AS calendar_date, year(day)::INT AS year, month(day)::INT AS month_number,
       {{month_names}}[month(day)] AS month_name,
       'T' || quarter(day) AS quarter, {{revenue_and_units}}
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(day)
LEFT JOIN game_sales ON sale_date = day
GROUP BY day
