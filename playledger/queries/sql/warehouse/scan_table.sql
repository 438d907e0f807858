SELECT sale_id, sale_date, revenue_usd FROM game_sales
