-- The distinct feed lines that can be loaded.
SELECT DISTINCT line_id, game_id, platform_id, country_id, sale_date,
       units_sold::INT AS units_sold, revenue_usd::DECIMAL(14, 2) AS revenue_usd
FROM sales_feed f
WHERE game_id IN (SELECT game_id FROM games)
  AND platform_id IN (SELECT platform_id FROM platforms)
  AND country_id IN (SELECT country_id FROM countries)
  AND sale_date IS NOT NULL
  AND f.units_sold BETWEEN 0 AND 2147483647
  AND f.revenue_usd >= 0 AND f.revenue_usd < 1000000000000
