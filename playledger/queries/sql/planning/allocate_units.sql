WITH weights AS ({{weights}}),
cells AS (
    SELECT game_id, date_trunc('month', sale_date)::DATE AS month, platform_id, country_id,
           p.weight AS platform_weight, c.weight AS country_weight, sum(units_sold) AS units
    FROM game_sales
    JOIN weights p ON p.dimension = 'platform' AND p.member_id = platform_id
    JOIN weights c ON c.dimension = 'country' AND c.member_id = country_id
    GROUP BY ALL
), by_platform AS (
    SELECT game_id, month, platform_id, sum(country_weight) AS countries_weight,
           sum(sum(units)) OVER game_month AS total,
           greatest(1, total * platform_weight // sum(platform_weight) OVER game_month) AS part
    FROM cells GROUP BY game_id, month, platform_id, platform_weight
    WINDOW game_month AS (PARTITION BY game_id, month)
)
SELECT game_id, month, platform_id, country_id, part::BIGINT AS platform_units,
       greatest(1, part * country_weight // countries_weight)::BIGINT AS allocated_units,
       units::BIGINT AS actual_units
FROM cells JOIN by_platform USING (game_id, month, platform_id)
WHERE total > 0
