-- Catalogued films with more than 30 ratings, scored, uncut.
WITH s AS (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
     c AS (SELECT avg(rating) AS c FROM ratings)
SELECT s.movie_id, m.title, m.genres, n_ratings, mean_rating,
       n_ratings / (n_ratings + 30) * mean_rating + 30 / (n_ratings + 30) * c AS weighted_score
FROM s JOIN movies m ON m.movie_id = s.movie_id, c WHERE n_ratings > 30
