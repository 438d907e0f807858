SELECT game_id, month, age_months, age_factor,
       (scored_units * age_factor * season_factor)::DECIMAL(12, 3) AS expected_units
FROM ({{lifecycle_factors}}) JOIN ({{score_catalog}}) USING (game_id) JOIN ({{months}}) USING (month)
