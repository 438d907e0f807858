-- Each member's weight, times 10,000 and the size of its dimension to make it a whole number.
SELECT dimension, member_id, name, w.weight IS NULL AS is_default,
       coalesce((w.weight * 10000)::BIGINT * count(*) OVER (PARTITION BY dimension), 10000) AS weight
FROM (SELECT 'platform' AS dimension, platform_id AS member_id, name FROM platforms
      UNION ALL SELECT 'country', country_id, name FROM countries)
LEFT JOIN market_weights w USING (dimension, name)
