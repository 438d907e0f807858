SELECT year, quarter, total_revenue FROM ({{report_period_revenue}}) WHERE visual = 'quarterly'
ORDER BY position
