WITH sales AS ({{wide_sales}}),
kept AS (SELECT title FROM sales GROUP BY title QUALIFY rank() OVER (ORDER BY sum(revenue_usd) DESC) <= 10)
SELECT title, publisher, {{revenue_and_units}}
FROM sales SEMI JOIN kept ON kept.title IS NOT DISTINCT FROM sales.title GROUP BY ALL
ORDER BY total_revenue DESC, title NULLS FIRST, publisher NULLS FIRST
