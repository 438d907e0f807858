WITH RECURSIVE links AS (
    SELECT game_id, publisher_id, developer_id
    FROM games JOIN publishers p USING (publisher_id) JOIN developers d USING (developer_id)
    WHERE p.name <> 'Unknown' AND d.name <> 'Unknown'
), neighbors AS (
    SELECT DISTINCT a.publisher_id, b.publisher_id AS neighbor FROM links a JOIN links b USING (developer_id)
), reached(publisher_id, origin) AS (
    SELECT publisher_id, publisher_id FROM links
    UNION SELECT neighbor, origin FROM reached JOIN neighbors USING (publisher_id) WHERE origin < neighbor
), placed AS (
    SELECT * FROM links
    JOIN (SELECT publisher_id, min(origin) AS network_id FROM reached GROUP BY ALL) USING (publisher_id)
), networks AS (
    SELECT network_id, count(DISTINCT publisher_id) + count(DISTINCT developer_id) AS network_members,
           count(DISTINCT game_id) AS network_games,
           coalesce(sum(revenue_usd), 0)::DECIMAL(24, 2) AS network_revenue
    FROM placed LEFT JOIN game_sales USING (game_id) GROUP BY ALL
)
SELECT * FROM (SELECT 'publisher' AS role, publisher_id AS member_id, network_id FROM placed
               UNION SELECT 'developer', developer_id, network_id FROM placed)
JOIN networks USING (network_id)
