WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY genre) / (SELECT count(*) FROM games) AS share
    FROM (SELECT DISTINCT * FROM ({{links}}))
), subsets AS (
    SELECT game_id, [genre] AS chosen, share AS expected FROM links
    UNION ALL
    SELECT game_id, list_append(chosen, genre), expected * share
    FROM subsets JOIN links USING (game_id) WHERE genre > chosen[-1]
)
SELECT array_to_string(chosen, ' + ') AS genres, len(chosen)::INT AS genre_count, count(*) AS games,
       count(*) / (SELECT count(*) FROM games) / any_value(expected) AS lift,
       coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue
FROM subsets
LEFT JOIN (SELECT game_id, sum(revenue_usd) AS revenue FROM game_sales GROUP BY ALL) USING (game_id)
WHERE len(chosen) > 1
GROUP BY chosen HAVING 100 * count(*) >= (SELECT count(*) FROM games)
