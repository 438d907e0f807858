SELECT row_number() OVER (ORDER BY line_id) AS sale_id, * EXCLUDE (line_id) FROM ({{sound_lines}})
