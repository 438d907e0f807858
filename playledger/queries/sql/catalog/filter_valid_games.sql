SELECT response_id, appid, title FROM ({{details}}) WHERE is_titled_game
