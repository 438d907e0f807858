SELECT sale_id, game_id, units_sold,
       (units_sold * coalesce(base_price_usd, 0)::DECIMAL(24, 2))::DECIMAL(24, 2) AS list_revenue,
       (list_revenue - revenue_usd)::DECIMAL(24, 2) AS revenue_gap
FROM game_sales JOIN games USING (game_id)
