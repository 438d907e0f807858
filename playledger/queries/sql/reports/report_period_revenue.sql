SELECT 'annual' AS visual, year, NULL AS quarter, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue,
       (row_number() OVER (ORDER BY total_revenue DESC, year NULLS FIRST))::INT AS position
FROM ({{wide_sales}}) GROUP BY year
UNION ALL
SELECT 'quarterly', year, label, sum(revenue_usd)::DECIMAL(24, 2),
       (row_number() OVER (ORDER BY year NULLS FIRST, label))::INT
FROM (SELECT *, if(year IS NULL, NULL, 'T' || quarter(sale_date)) AS label FROM ({{wide_sales}}))
GROUP BY year, label
