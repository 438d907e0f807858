WITH steps AS (
    SELECT month, sum(revenue_usd)::DECIMAL(24, 2) AS revenue,
           lag(revenue) OVER (ORDER BY month) AS prev_month_revenue,
           (100 * prev_month_revenue)::HUGEINT AS base, (100 * revenue)::HUGEINT - base AS change
    FROM ({{wide_sales}}) GROUP BY month
)
SELECT month, revenue, prev_month_revenue,
       ((sign(change) * ((20000 * abs(change) + base) // nullif(2 * base, 0)))::DECIMAL(24, 0)
           * 0.01)::DECIMAL(24, 2) AS mom_growth_pct
FROM steps
ORDER BY month
