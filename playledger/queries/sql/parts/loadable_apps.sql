-- Each app's first response that can be loaded.
SELECT d.*, r.release_date
FROM ({{details}}) d
LEFT JOIN ({{normalize_release_dates}}) r USING (release_text)
WHERE is_titled_game AND fits
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at, response_id) = 1
