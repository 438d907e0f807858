SELECT year, total_revenue FROM ({{report_period_revenue}}) WHERE visual = 'annual'
ORDER BY position
