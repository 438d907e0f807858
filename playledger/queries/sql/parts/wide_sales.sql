-- Every sale with its attributes, which are null where an id matches nothing.
SELECT s.*, p.name AS platform, p.company, p.launch_year, p.revenue_cut_pct,
       c.name AS country, c.region, pub.name AS publisher, dev.name AS developer,
       g.game_id IS NOT NULL AS known_game, g.title, g.release_date, g.created_at,
       g.base_price_usd, g.positive_review_pct, g.is_indie,
       CASE WHEN g.is_indie THEN 'Indie' WHEN known_game THEN 'Non-Indie' END AS category,
       date_trunc('month', sale_date)::DATE AS month,
       date_trunc('quarter', sale_date)::DATE AS quarter,
       CASE WHEN year(sale_date) BETWEEN 2023 AND 2025 THEN year(sale_date)::INT END AS year
FROM game_sales s
LEFT JOIN platforms p ON p.platform_id = s.platform_id
LEFT JOIN countries c ON c.country_id = s.country_id
LEFT JOIN games g ON g.game_id = s.game_id
LEFT JOIN publishers pub ON pub.publisher_id = g.publisher_id
LEFT JOIN developers dev ON dev.developer_id = g.developer_id
