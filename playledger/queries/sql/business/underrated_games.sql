WITH ranked AS (
    SELECT game_id, title, positive_review_pct, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue,
           rank() OVER (ORDER BY total_revenue) - 1 AS below, greatest(count(*) OVER () - 1, 1) AS others
    FROM ({{wide_sales}}) WHERE positive_review_pct IS NOT NULL GROUP BY 1, 2, 3
)
SELECT title, positive_review_pct, total_revenue,
       ((200 * below + others) // (2 * others) * 0.01)::DECIMAL(3, 2) AS revenue_percentile
FROM ranked WHERE positive_review_pct >= 90
ORDER BY revenue_percentile, total_revenue, game_id LIMIT 10
