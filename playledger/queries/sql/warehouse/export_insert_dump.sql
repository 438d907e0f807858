WITH tuples AS (
    SELECT table_no, table_name, place::BIGINT AS row_no,
           string_agg(column_name, ', ' ORDER BY ordinal_position) AS names,
           string_agg(CASE
               WHEN cell IS NULL THEN 'NULL'
               WHEN data_type = 'VARCHAR' THEN '''' || replace(cell, '''', '''''') || ''''
               WHEN data_type = 'DATE' THEN '''' || cell || '''::date'
               WHEN data_type = 'TIMESTAMP' THEN
                   replace(strftime(cell::TIMESTAMP, '''%Y-%m-%dT%H:%M:%S.%f''::timestamp'), '.000000', '')
               ELSE cell END, ', ' ORDER BY ordinal_position) AS literals
    FROM ({{cells}}) GROUP BY ALL
)
SELECT table_no::INT AS table_no, table_name, (row_no - 1) // 500 + 1 AS chunk_no,
       count(*)::INT AS row_count,
       'INSERT INTO ' || table_name || ' (' || any_value(names) || ') VALUES' || chr(10)
           || string_agg('(' || literals || ')', E',\n' ORDER BY row_no) || ';' AS statement
FROM tuples GROUP BY 1, 2, 3
