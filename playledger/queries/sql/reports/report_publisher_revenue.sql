SELECT publisher, total_revenue FROM ({{report_publisher_page}}) WHERE total_revenue IS NOT NULL
ORDER BY total_revenue DESC, publisher NULLS FIRST
