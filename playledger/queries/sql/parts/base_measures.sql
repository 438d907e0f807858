{{revenue_and_units}},
sum(revenue_usd)::DOUBLE / nullif(sum(units_sold), 0) AS avg_ticket,
count(DISTINCT game_id) AS distinct_games_sold
