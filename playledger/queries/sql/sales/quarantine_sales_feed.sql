SELECT line_id, game_id, platform_id, country_id, sale_date, units_sold, revenue_usd,
       concat_ws(',',
           CASE WHEN game_id IS NULL OR platform_id IS NULL OR country_id IS NULL OR sale_date IS NULL
                     OR units_sold IS NULL OR revenue_usd IS NULL THEN 'missing_value' END,
           CASE WHEN units_sold < 0 OR revenue_usd < 0 THEN 'negative_amount' END,
           CASE WHEN units_sold > 2147483647 OR revenue_usd >= 1000000000000 THEN 'too_large' END,
           CASE WHEN game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
                THEN 'unknown_game' END,
           CASE WHEN platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM platforms)
                THEN 'unknown_platform' END,
           CASE WHEN country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries)
                THEN 'unknown_country' END) AS reasons,
       deliveries
FROM (SELECT *, count(*) AS deliveries FROM sales_feed GROUP BY ALL)
WHERE reasons <> ''
