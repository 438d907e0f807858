SELECT total_platforms FROM ({{report_executive_cards}})
