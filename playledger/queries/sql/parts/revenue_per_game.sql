((((200 * sum(revenue_usd))::HUGEINT + count(DISTINCT game_id))
    // (2 * count(DISTINCT game_id)))::BIGINT * 0.01)::DECIMAL(24, 2)
