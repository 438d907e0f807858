WITH details AS (SELECT DISTINCT response_id, appid, epoch_us(fetched_at) AS asked FROM app_details WHERE status < 400),
reviews AS (
    SELECT DISTINCT response_id, appid, epoch_us(fetched_at) AS fetched, total_reviews
    FROM app_reviews JOIN ({{read_review_summaries}}) USING (response_id, appid) WHERE status < 400
)
SELECT d.response_id AS details_id, r.response_id AS reviews_id, d.appid,
       (fetched - asked) // 1000000 AS wait_seconds, total_reviews
FROM details d LEFT JOIN reviews r ON r.appid = d.appid AND fetched BETWEEN asked AND asked + 60000000
