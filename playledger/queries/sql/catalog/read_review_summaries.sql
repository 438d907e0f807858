SELECT response_id, appid, document IS NOT NULL AS answered,
       coalesce((document ->> '$.query_summary.total_reviews')::BIGINT, 0) AS total_reviews,
       coalesce((document ->> '$.query_summary.total_positive')::BIGINT, 0) AS total_positive,
       (((20000 * total_positive::HUGEINT + total_reviews) // nullif(2 * total_reviews::HUGEINT, 0))::INT
           * 0.01)::DECIMAL(5, 2) AS positive_review_pct
FROM (
    SELECT DISTINCT response_id, appid,
           CASE WHEN status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END
               AS document
    FROM app_reviews
)
