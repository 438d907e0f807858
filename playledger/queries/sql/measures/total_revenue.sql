SELECT company, year, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue FROM ({{wide_sales}}) GROUP BY ALL
