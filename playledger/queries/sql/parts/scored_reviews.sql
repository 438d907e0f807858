SELECT * FROM ({{read_review_summaries}})
JOIN (SELECT DISTINCT response_id, fetched_at FROM app_reviews) USING (response_id)
WHERE total_reviews > 0
