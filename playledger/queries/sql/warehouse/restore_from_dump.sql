SELECT table_name, column_name, count(place) AS row_count, count(place) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN c.data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM ({{columns}}) c LEFT JOIN ({{cells}}) USING (table_name, column_name)
GROUP BY table_name, column_name, c.data_type
