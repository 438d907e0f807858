SELECT total_revenue FROM ({{report_executive_cards}})
