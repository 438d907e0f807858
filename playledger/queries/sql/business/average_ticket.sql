SELECT platform AS scope, avg_price_per_unit AS avg_ticket FROM ({{platform_sales}})
UNION ALL
SELECT 'Overall',
       {{revenue_per_unit}}
FROM game_sales
ORDER BY avg_ticket DESC NULLS FIRST, scope
