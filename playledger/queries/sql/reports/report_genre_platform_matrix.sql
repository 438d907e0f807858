SELECT if(grouping(platform) = 0, 'cell', 'genre_total') AS cell_type, genre, platform,
       sum(revenue_usd)::DECIMAL(24, 2) AS revenue
FROM ({{wide_sales}}) JOIN ({{links}}) USING (game_id) GROUP BY genre, ROLLUP (platform)
UNION ALL
SELECT if(grouping(platform) = 0, 'platform_total', 'grand_total'), NULL, platform,
       sum(revenue_usd)::DECIMAL(24, 2)
FROM ({{wide_sales}}) GROUP BY ROLLUP (platform) HAVING count(*) > 0
