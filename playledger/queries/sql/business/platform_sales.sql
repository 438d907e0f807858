SELECT platform, {{units_and_revenue}},
       {{revenue_per_unit}} AS avg_price_per_unit
FROM ({{wide_sales}}) WHERE platform IS NOT NULL GROUP BY platform
ORDER BY total_revenue DESC, platform
