SELECT game_id, month, datediff('month', date_trunc('month', release_date), month)::INT AS age_months,
       CASE WHEN age_months IS NULL THEN 0.50 WHEN age_months = 0 THEN 3.00 WHEN age_months <= 2 THEN 1.80
            WHEN age_months <= 6 THEN 1.00 WHEN age_months <= 18 THEN 0.50 ELSE 0.25 END AS age_factor
FROM games JOIN ({{months}}) ON release_date IS NULL OR month >= date_trunc('month', release_date)
