SELECT category, count(DISTINCT game_id) AS games_count, {{units_and_revenue}},
       ((((100 * sum(positive_review_pct))::HUGEINT + 5 * count(positive_review_pct))
           // nullif(10 * count(positive_review_pct), 0))::INT * 0.1)::DECIMAL(5, 1) AS avg_review_score,
       {{revenue_per_game}} AS avg_revenue_per_game
FROM ({{wide_sales}}) WHERE known_game GROUP BY category, is_indie
ORDER BY total_revenue DESC, category
