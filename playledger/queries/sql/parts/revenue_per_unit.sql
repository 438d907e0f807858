-- Decimals are divided as doubles, so rounding half up is done on whole numbers.
((((200 * sum(revenue_usd))::HUGEINT + sum(units_sold)) // nullif(2 * sum(units_sold), 0))::BIGINT
    * 0.01)::DECIMAL(24, 2)
