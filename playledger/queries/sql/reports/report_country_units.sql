SELECT country, total_units FROM ({{report_country_page}})
ORDER BY total_units DESC, country NULLS FIRST
