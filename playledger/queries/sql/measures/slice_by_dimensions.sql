SELECT publisher, developer, region, year,
       {{base_measures}}
FROM ({{wide_sales}}) WHERE launch_year < 2015 AND year IN (2024, 2025) GROUP BY ALL
