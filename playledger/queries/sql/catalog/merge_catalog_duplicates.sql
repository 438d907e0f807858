-- Full Unicode lower-casing turns a dotted capital I into two characters, which DuckDB's does not.
WITH studios AS (
    SELECT table_name, member_id, lower(replace(trim(name, ' '), chr(304), 'i' || chr(775))) AS plain
    FROM (
        SELECT 'publishers' AS table_name, publisher_id AS member_id, name FROM publishers
        UNION ALL SELECT 'developers', developer_id, name FROM developers
    )
), members AS (
    SELECT table_name, member_id, [plain] AS likeness FROM studios
    UNION ALL SELECT 'games', game_id, CASE
        WHEN plain <> 'unknown' THEN [plain, lower(replace(trim(title, ' '), chr(304), 'i' || chr(775)))]
        ELSE [game_id::VARCHAR]
    END
    FROM games LEFT JOIN studios ON table_name = 'publishers' AND member_id = publisher_id
), merged AS (
    SELECT table_name, member_id, min(member_id) OVER alike AS kept_id, count(*) OVER alike AS group_size
    FROM members WINDOW alike AS (PARTITION BY table_name, likeness)
), credited AS (
    SELECT unnest(['games', 'publishers', 'developers']) AS table_name,
           unnest([g.game_id, publisher_id, developer_id]) AS member_id, revenue_usd
    FROM game_sales s JOIN merged m ON m.table_name = 'games' AND m.member_id = s.game_id
    JOIN games g ON g.game_id = m.kept_id
), totals AS (
    SELECT table_name, kept_id, count(*) AS sales, sum(revenue_usd) AS revenue
    FROM credited JOIN merged USING (table_name, member_id) GROUP BY ALL
)
SELECT table_name, member_id, kept_id, group_size, coalesce(sales, 0) AS sale_rows,
       coalesce(revenue, 0)::DECIMAL(24, 2) AS total_revenue
FROM merged LEFT JOIN totals USING (table_name, kept_id)
