SELECT game_id, platform_id, country_id, date_trunc('month', sale_date)::DATE AS month,
       count(*) AS row_count, min(sale_id) AS first_sale_id, sum(s.units_sold)::BIGINT AS units_sold,
       sum(s.revenue_usd)::DECIMAL(24, 2) AS revenue_usd,
       count(*) - count(DISTINCT (sale_date, s.units_sold, s.revenue_usd)) AS copies
FROM game_sales s GROUP BY ALL HAVING count(*) > 1
