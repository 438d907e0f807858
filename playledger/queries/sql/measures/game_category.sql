SELECT game_id, if(is_indie, 'Indie', 'Non-Indie') AS category FROM games
