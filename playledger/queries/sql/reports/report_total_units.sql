SELECT total_units FROM ({{report_executive_cards}})
