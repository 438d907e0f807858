SELECT region, category, sum(units_sold)::BIGINT AS total_units FROM ({{wide_sales}}) GROUP BY ALL
