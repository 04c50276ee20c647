-- User of every rating row of films titled 'The Long Harbor (1994)'.
SELECT r.user_id FROM ratings r JOIN movies m ON m.movie_id = r.movie_id WHERE m.title = 'The Long Harbor (1994)'
