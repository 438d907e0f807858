SELECT genre, revenue_usd AS total_revenue FROM ({{vw_genre_revenue}})
ORDER BY total_revenue DESC, genre
