WITH lines AS ({{sound_lines}})
SELECT * FROM game_sales s
WHERE NOT EXISTS (
    SELECT 1 FROM lines l
    WHERE l.game_id = s.game_id AND l.platform_id = s.platform_id AND l.country_id = s.country_id
      AND date_trunc('month', l.sale_date) = date_trunc('month', s.sale_date)
)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(sale_id), 0) FROM game_sales) + row_number() OVER (ORDER BY line_id) AS sale_id, *
FROM lines
