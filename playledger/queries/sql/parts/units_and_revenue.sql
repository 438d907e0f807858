sum(units_sold)::BIGINT AS total_units, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue
