-- Count and mean of non-null ratings per rated film.
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id
