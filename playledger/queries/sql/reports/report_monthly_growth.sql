SELECT year(period_start)::INT AS year, month(period_start)::INT AS month_number,
       {{month_names}}[month_number] AS month_name,
       revenue_mom
FROM ({{revenue_prev_month}}) WHERE grain = 'month' AND revenue_mom IS NOT NULL
ORDER BY period_start
