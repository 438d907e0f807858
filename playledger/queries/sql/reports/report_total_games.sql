SELECT total_games FROM ({{report_executive_cards}})
