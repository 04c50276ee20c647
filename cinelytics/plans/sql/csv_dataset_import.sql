WITH r AS (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
t AS (SELECT movie_id, count(tag) AS n_tags FROM tags GROUP BY movie_id)
SELECT movie_id, title, genres, coalesce(n_ratings, 0) AS n_ratings, mean_rating, coalesce(n_tags, 0) AS n_tags
FROM movies LEFT JOIN r USING (movie_id) LEFT JOIN t USING (movie_id)
