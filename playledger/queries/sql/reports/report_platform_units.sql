SELECT platform, total_units FROM ({{report_platform_page}})
ORDER BY total_units DESC, platform NULLS FIRST
