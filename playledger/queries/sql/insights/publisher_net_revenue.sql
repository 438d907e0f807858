SELECT publisher, platform, quarter, sum(revenue_usd)::DECIMAL(24, 2) AS gross_revenue,
       round(gross_revenue * revenue_cut_pct * 0.01, 2)::DECIMAL(24, 2) AS platform_fee,
       (gross_revenue - platform_fee)::DECIMAL(24, 2) AS net_revenue
FROM ({{wide_sales}}) WHERE publisher IS NOT NULL AND platform IS NOT NULL
GROUP BY publisher, platform, quarter, revenue_cut_pct
