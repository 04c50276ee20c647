-- Films with strictly more than 30 non-null ratings.
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM ratings GROUP BY movie_id HAVING count(rating) > 30
