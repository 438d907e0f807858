WITH released AS (
    SELECT game_id, release_date, date_trunc('quarter', release_date)::DATE AS release_quarter,
           count(*) OVER (PARTITION BY release_quarter) AS cohort_games
    FROM games WHERE release_date IS NOT NULL
)
SELECT release_quarter,
       datediff('month', date_trunc('month', release_date), date_trunc('month', sale_date))::INT AS age_months,
       cohort_games, count(DISTINCT game_id) AS games_sold, {{units_and_revenue}},
       (sum(total_revenue) OVER (PARTITION BY release_quarter ORDER BY age_months))::DECIMAL(24, 2)
           AS cumulative_revenue
FROM released JOIN game_sales USING (game_id) GROUP BY 1, 2, 3
