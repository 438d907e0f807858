SELECT platform, game_id, sum(units_sold)::BIGINT AS units_estimate,
       (sum(units_estimate) OVER (PARTITION BY platform))::BIGINT AS platform_units
FROM ({{wide_sales}}) WHERE platform IS NOT NULL GROUP BY platform, game_id
QUALIFY platform_units > 0 AND 1000 * units_estimate >= platform_units
