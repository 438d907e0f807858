WITH weights AS (SELECT *, sum(weight) OVER (PARTITION BY dimension) AS summed FROM ({{weights}})),
parts AS (
    SELECT month, p.member_id AS platform_id, c.member_id AS country_id, base_price_usd,
           greatest(1, floor(expected_units)::BIGINT * p.weight // p.summed::BIGINT) AS on_platform,
           greatest(1, on_platform * c.weight // c.summed::BIGINT) AS units
    FROM ({{demand_baseline}}) JOIN games USING (game_id)
    JOIN weights p ON p.dimension = 'platform'
    JOIN weights c ON c.dimension = 'country'
)
SELECT month, platform_id, country_id, sum(units)::BIGINT AS planned_units,
       sum(units * coalesce(base_price_usd, 0))::DECIMAL(24, 2) AS planned_revenue
FROM parts GROUP BY ALL
