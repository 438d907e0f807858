SELECT developer, sum(revenue_usd)::DOUBLE / nullif(sum(units_sold), 0) AS avg_ticket
FROM ({{wide_sales}}) GROUP BY ALL
