SELECT result_name, row_count, revenue::DECIMAL(24, 2) AS revenue_total
FROM (
    SELECT 'platform_sales', count(*), sum(total_revenue) FROM ({{platform_sales}})
    UNION ALL SELECT 'top_publishers', count(*), sum(total_revenue) FROM ({{top_publishers}})
    UNION ALL SELECT 'top_genre_per_platform', count(*), sum(revenue) FROM ({{top_genre_per_platform}})
    UNION ALL SELECT 'country_revenue', count(*), sum(total_revenue) FROM ({{country_revenue}})
    UNION ALL SELECT 'quarterly_revenue', count(*), sum(total_revenue) FROM ({{quarterly_revenue}})
    UNION ALL SELECT 'monthly_growth', count(*), sum(revenue) FROM ({{monthly_growth}})
    UNION ALL SELECT 'average_ticket', count(*), NULL FROM ({{average_ticket}})
    UNION ALL SELECT 'top_games', count(*), sum(total_revenue) FROM ({{top_games}})
    UNION ALL SELECT 'indie_comparison', count(*), sum(total_revenue) FROM ({{indie_comparison}})
    UNION ALL SELECT 'underrated_games', count(*), sum(total_revenue) FROM ({{underrated_games}})
    UNION ALL SELECT 'vw_executive_summary', count(*), sum(revenue_usd) FROM ({{vw_executive_summary}})
    UNION ALL SELECT 'vw_platform_performance', count(*), sum(revenue) FROM ({{vw_platform_performance}})
    UNION ALL SELECT 'vw_genre_revenue', count(*), sum(revenue_usd) FROM ({{vw_genre_revenue}})
) AS results(result_name, row_count, revenue)
