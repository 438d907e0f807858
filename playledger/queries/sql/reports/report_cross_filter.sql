WITH choices(filter_field, filter_value) AS (
    SELECT 'platform', name FROM platforms
    UNION SELECT 'country', name FROM countries
    UNION SELECT 'publisher', name FROM publishers
    UNION SELECT 'genre', name FROM genres
    UNION SELECT 'category', unnest(['Indie', 'Non-Indie'])
    UNION SELECT 'year', unnest(['2023', '2024', '2025'])
), chosen_games(filter_field, filter_value, game_id) AS (
    SELECT 'publisher', name, game_id FROM games JOIN publishers USING (publisher_id)
    UNION SELECT 'genre', genre, game_id FROM ({{links}})
    UNION SELECT 'category', category, game_id FROM ({{game_category}})
), chosen_sales AS (
    SELECT filter_field, filter_value, units_sold, revenue_usd FROM chosen_games JOIN game_sales USING (game_id)
    UNION ALL
    SELECT unnest(['platform', 'country', 'year']), unnest([platform, country, year::VARCHAR]),
           units_sold, revenue_usd
    FROM ({{wide_sales}})
), titles AS (
    SELECT filter_field, filter_value, count(DISTINCT title) AS titles
    FROM chosen_games JOIN games USING (game_id) GROUP BY ALL
)
SELECT filter_field, filter_value, {{revenue_and_units}},
       if(filter_field IN ('platform', 'country', 'year'), (SELECT count(DISTINCT title) FROM games),
          coalesce(any_value(titles.titles), 0)) AS total_games,
       if(filter_field = 'platform', 1, (SELECT count(*) FROM platforms)) AS total_platforms
FROM choices
LEFT JOIN titles USING (filter_field, filter_value)
LEFT JOIN chosen_sales USING (filter_field, filter_value)
GROUP BY filter_field, filter_value
