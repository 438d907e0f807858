SELECT platform, total_revenue, revenue_share FROM ({{report_platform_page}})
ORDER BY total_revenue DESC, platform NULLS FIRST
