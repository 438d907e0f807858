SELECT publisher, titles FROM ({{report_publisher_page}}) WHERE titles > 0
ORDER BY titles DESC, publisher NULLS FIRST
