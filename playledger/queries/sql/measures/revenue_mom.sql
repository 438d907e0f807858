WITH monthly AS (
    SELECT publisher, platform, month, sum(revenue_usd)::DECIMAL(24, 2) AS revenue
    FROM ({{wide_sales}}) GROUP BY ALL
), paired AS (
    SELECT coalesce(a.publisher, b.publisher) AS publisher, coalesce(a.platform, b.platform) AS platform,
           coalesce(a.month, b.month + INTERVAL 1 MONTH)::DATE AS month,
           a.revenue AS total_revenue, b.revenue AS revenue_prev_month,
           (coalesce(a.revenue, 0) - b.revenue) / nullif(b.revenue, 0) AS revenue_mom
    FROM monthly a FULL JOIN monthly b
      ON a.publisher IS NOT DISTINCT FROM b.publisher AND a.platform IS NOT DISTINCT FROM b.platform
     AND a.month = b.month + INTERVAL 1 MONTH
)
SELECT * FROM paired WHERE year(month) = 2025
