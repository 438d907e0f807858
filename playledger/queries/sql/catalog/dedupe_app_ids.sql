SELECT appid, row_number() OVER (ORDER BY appid) AS position FROM app_details GROUP BY appid
