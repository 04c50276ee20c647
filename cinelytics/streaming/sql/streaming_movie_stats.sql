-- Per-film count and mean of non-null ratings once every row has arrived.
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id
