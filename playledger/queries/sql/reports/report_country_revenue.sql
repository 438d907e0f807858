SELECT country, total_revenue FROM ({{report_country_page}})
