SELECT game_id,
       CASE WHEN coalesce(base_price_usd, 0) <= 0 THEN 8000 WHEN base_price_usd < 15 THEN 6000
            WHEN base_price_usd < 30 THEN 4000 WHEN base_price_usd < 50 THEN 2500 ELSE 1500 END AS base_units,
       CASE WHEN positive_review_pct IS NULL THEN 0.7 WHEN positive_review_pct >= 90 THEN 1.6
            WHEN positive_review_pct >= 80 THEN 1.3 WHEN positive_review_pct >= 70 THEN 1.0
            WHEN positive_review_pct >= 60 THEN 0.7 ELSE 0.4 END AS review_factor,
       (base_units * review_factor)::INT AS scored_units
FROM games
