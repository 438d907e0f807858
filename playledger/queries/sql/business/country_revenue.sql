WITH totals AS (
    SELECT country, region, {{units_and_revenue}}, (100 * sum(sum(revenue_usd)) OVER ())::HUGEINT AS all_cents
    FROM ({{wide_sales}}) WHERE country IS NOT NULL GROUP BY country, region
)
SELECT * EXCLUDE (all_cents),
       ((((2000000 * total_revenue)::HUGEINT + all_cents) // nullif(2 * all_cents, 0))::INT
           * 0.01)::DECIMAL(5, 2) AS pct_of_total_revenue
FROM totals
ORDER BY total_revenue DESC, country
