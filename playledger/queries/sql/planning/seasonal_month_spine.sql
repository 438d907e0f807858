SELECT month, season_factor, coalesce(sum(s.units_sold), 0)::BIGINT AS units_sold,
       (((20000 * coalesce(sum(s.units_sold), 0) + (100 * season_factor)::INT)
           // (200 * season_factor)::INT)::BIGINT * 0.01)::DECIMAL(24, 2) AS adjusted_units
FROM ({{months}}) LEFT JOIN game_sales s ON date_trunc('month', sale_date) = month
GROUP BY month, season_factor
