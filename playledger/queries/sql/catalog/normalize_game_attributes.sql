SELECT appid, title, publisher, developer,
       coalesce(array_to_string([g FOR g, i IN a.genres IF list_position(a.genres, g) = i], ', '), '')
           AS genres,
       list_contains(a.genres, 'Indie') AS is_indie, price::DECIMAL(10, 2) AS base_price_usd,
       release_date
FROM ({{loadable_apps}}) a
