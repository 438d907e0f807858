SELECT platform, {{revenue_and_units}},
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share, avg(revenue_usd) AS avg_sale
FROM ({{wide_sales}}) GROUP BY platform
ORDER BY total_revenue DESC, platform NULLS FIRST
