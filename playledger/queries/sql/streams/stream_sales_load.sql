SELECT *, date_trunc('month', sale_date)::DATE AS month FROM ({{sound_lines}})
