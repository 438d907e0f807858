SELECT platform, avg_sale FROM ({{report_platform_page}})
ORDER BY avg_sale DESC, platform NULLS FIRST
