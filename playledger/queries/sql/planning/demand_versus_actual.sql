SELECT game_id, year(month)::INT AS year, sum(b.expected_units)::DECIMAL(18, 3) AS expected_units,
       coalesce(sum(units), 0)::BIGINT AS actual_units,
       coalesce(sum(units), 0) / sum(b.expected_units)::DOUBLE AS attainment
FROM ({{demand_baseline}}) b
LEFT JOIN (SELECT game_id, date_trunc('month', sale_date)::DATE AS month, sum(units_sold) AS units
           FROM game_sales GROUP BY ALL) USING (game_id, month)
GROUP BY 1, 2
