SELECT appid, response_id, title FROM ({{new_apps}})
