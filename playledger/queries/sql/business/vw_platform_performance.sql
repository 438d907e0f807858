SELECT platform, quarter, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue_usd)::DECIMAL(24, 2) AS revenue, count(DISTINCT game_id) AS distinct_games_sold
FROM ({{wide_sales}}) WHERE platform IS NOT NULL GROUP BY ALL
