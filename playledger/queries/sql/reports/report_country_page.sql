SELECT country, {{revenue_and_units}}
FROM ({{wide_sales}}) GROUP BY country
ORDER BY total_units DESC, country NULLS FIRST
