-- Rated films missing from the catalogue.
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
