SELECT game_id, platform_id, country_id, date_trunc('month', sale_date)::DATE AS month, line_id,
       sale_date, units_sold, revenue_usd, count(*) OVER cell - 1 AS superseded_lines
FROM ({{sound_lines}}) JOIN (SELECT DISTINCT line_id, reported_at FROM sales_feed) USING (line_id)
WINDOW cell AS (PARTITION BY game_id, platform_id, country_id, date_trunc('month', sale_date))
QUALIFY row_number() OVER (cell ORDER BY reported_at DESC, line_id DESC) = 1
