WITH texts AS (
    SELECT release_text, count(DISTINCT appid) AS apps,
           regexp_replace(release_text, '[\pZ\t-\r\x85]+', ' ', 'g') AS tidy
    FROM ({{details}}) WHERE release_text IS NOT NULL GROUP BY release_text
), readings AS (
    SELECT *,
           CASE WHEN tidy SIMILAR TO '\d\d? [A-Za-z]{3}, \d{4}' AND tidy NOT LIKE '%0000'
                THEN try_strptime(tidy, '%d %b, %Y') END AS day_first,
           CASE WHEN tidy SIMILAR TO '[A-Za-z]{3} \d\d?, \d{4}' AND tidy NOT LIKE '%0000'
                THEN try_strptime(tidy, '%b %d, %Y') END AS month_first
    FROM texts
)
SELECT release_text, apps, coalesce(day_first, month_first)::DATE AS release_date,
       CASE WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first' ELSE 'none' END AS form
FROM readings
