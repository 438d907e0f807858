SELECT count(*) AS row_count, {{units_and_revenue}} FROM game_sales
