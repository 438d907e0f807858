sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue, sum(units_sold)::BIGINT AS total_units
