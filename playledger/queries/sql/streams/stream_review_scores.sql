SELECT appid, response_id, total_reviews, r.positive_review_pct, game_id,
       (r.positive_review_pct - g.positive_review_pct)::DECIMAL(6, 2) AS score_change
FROM ({{scored_reviews}}) r LEFT JOIN games g ON store_appid = appid
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, response_id DESC) = 1
