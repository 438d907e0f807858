WITH periods AS (
    SELECT DISTINCT grain, date_trunc(grain, month)::DATE AS period_start, to_months(span) AS span
    FROM (SELECT month, unnest(['month', 'quarter', 'year']) AS grain, unnest([1, 3, 12]) AS span
          FROM ({{months}}))
), days AS (
    SELECT sale_date, sum(revenue_usd) AS revenue FROM game_sales
    WHERE year(sale_date) BETWEEN 2023 AND 2025 GROUP BY ALL
), paired AS (
    SELECT grain, period_start,
           (SELECT sum(revenue) FROM days WHERE sale_date >= period_start AND sale_date < period_start + span
           )::DECIMAL(24, 2) AS total_revenue,
           (SELECT sum(revenue) FROM days WHERE sale_date >= period_start - INTERVAL 1 MONTH
                AND sale_date < period_start + span - INTERVAL 1 MONTH)::DECIMAL(24, 2) AS revenue_prev_month
    FROM periods
)
SELECT *, (coalesce(total_revenue, 0) - revenue_prev_month) / nullif(revenue_prev_month, 0) AS revenue_mom
FROM paired
