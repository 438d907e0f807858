SELECT name AS platform, date_trunc('quarter', sale_date)::DATE AS quarter,
       sum(units_sold)::BIGINT AS units_sold, sum(revenue_usd)::DECIMAL(24, 2) AS revenue,
       count(DISTINCT game_id) AS distinct_games_sold
FROM ({{sound_lines}}) JOIN platforms USING (platform_id) GROUP BY ALL
