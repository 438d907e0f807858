SELECT game_id, appid AS store_appid, title, publisher, developer, release_date,
       price::DECIMAL(10, 2) AS base_price_usd, positive_review_pct,
       list_contains(genres, 'Indie') AS is_indie, list_unique(genres)::INT AS genre_count
FROM ({{new_apps}}) JOIN ({{attach_review_scores}}) USING (appid)
