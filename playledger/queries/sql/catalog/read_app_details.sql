SELECT response_id, appid, state, app_type, name, first_publisher, first_developer, genre_entries,
       price_cents, release_text
FROM ({{details}})
