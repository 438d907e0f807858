SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY sum(revenue_usd) DESC, game_id))::INT
           AS position,
       game_id, title, {{units_and_revenue}}
FROM (SELECT *, (month - to_months(unnest([0, 1, 2])))::DATE AS period_start
      FROM ({{stream_sales_load}}))
JOIN games USING (game_id)
GROUP BY period_start, game_id, title
QUALIFY position <= 10
