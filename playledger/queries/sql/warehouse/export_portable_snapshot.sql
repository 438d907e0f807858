SELECT game_id, store_appid, title, publisher_id, developer_id, release_date::VARCHAR AS release_date,
       base_price_usd::DOUBLE AS base_price_usd, positive_review_pct::DOUBLE AS positive_review_pct,
       is_indie::BIGINT AS is_indie,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at,
       name AS publisher, count(sale_id) AS sale_rows, sum(revenue_usd)::DOUBLE AS revenue_usd,
       max(sale_date)::VARCHAR AS last_sale_date
FROM games LEFT JOIN publishers USING (publisher_id) LEFT JOIN game_sales USING (game_id)
GROUP BY ALL
