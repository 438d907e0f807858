SELECT title, publisher, genres, base_price_usd, positive_review_pct, {{units_and_revenue}}
FROM ({{wide_sales}})
LEFT JOIN (SELECT game_id, string_agg(genre, ', ' ORDER BY genre) AS genres
           FROM ({{links}}) GROUP BY game_id) USING (game_id)
WHERE publisher IS NOT NULL GROUP BY ALL
ORDER BY total_revenue DESC, title, publisher, genres, base_price_usd, positive_review_pct LIMIT 10
