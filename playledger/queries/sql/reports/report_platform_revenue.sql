SELECT platform, total_revenue FROM ({{report_platform_page}})
ORDER BY total_revenue DESC, platform NULLS FIRST
