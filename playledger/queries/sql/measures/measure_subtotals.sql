SELECT ['platform,country,year', 'platform,country', 'platform,year', 'platform', 'country,year',
        'country', 'year', 'total'][grouping(platform, country, year) + 1] AS grouped_by,
       platform, country, year,
       {{base_measures}}
FROM ({{wide_sales}}) GROUP BY CUBE (platform, country, year) HAVING count(*) > 0
