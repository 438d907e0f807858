WITH kept AS (
    SELECT game_sales.*, year(release_date)::INT AS release_year
    FROM game_sales JOIN games USING (game_id) JOIN countries USING (country_id)
    WHERE year(sale_date) IN (2024, 2025) AND region IN ('Old Midlands', 'Dawn Isles')
      AND created_at < TIMESTAMP '2025-07-01'
), linked AS (
    FROM kept JOIN ({{links}}) USING (game_id)
), placed AS (
    SELECT 'genre,release_year' AS grouped_by, * FROM linked
    UNION ALL BY NAME SELECT 'genre' AS grouped_by, * EXCLUDE (release_year) FROM linked
    UNION ALL BY NAME SELECT 'release_year' AS grouped_by, * FROM kept
    UNION ALL BY NAME SELECT 'total' AS grouped_by, * EXCLUDE (release_year) FROM kept
)
SELECT grouped_by, genre, release_year, {{base_measures}} FROM placed GROUP BY ALL
