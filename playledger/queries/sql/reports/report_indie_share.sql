SELECT category, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM ({{wide_sales}}) GROUP BY category
ORDER BY total_revenue DESC, category NULLS FIRST
