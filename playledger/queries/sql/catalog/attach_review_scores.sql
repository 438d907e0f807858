SELECT appid, first(positive_review_pct ORDER BY fetched_at, response_id) AS positive_review_pct
FROM (SELECT DISTINCT appid FROM app_details) LEFT JOIN ({{scored_reviews}}) USING (appid)
GROUP BY appid
