-- Catalogued films with no ratings row.
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
