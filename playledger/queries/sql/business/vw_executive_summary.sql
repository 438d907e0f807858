SELECT month, platform, country, title AS game_title, publisher, is_indie, positive_review_pct,
       units_sold, revenue_usd
FROM ({{wide_sales}})
WHERE platform IS NOT NULL AND country IS NOT NULL AND publisher IS NOT NULL
