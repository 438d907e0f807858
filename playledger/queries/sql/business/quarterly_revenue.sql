SELECT date_trunc('quarter', sale_date)::DATE AS quarter_start, year(sale_date)::INT AS year,
       quarter(sale_date)::INT AS quarter, {{units_and_revenue}}
FROM game_sales GROUP BY ALL
ORDER BY quarter_start
