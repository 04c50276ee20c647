-- Top 10 'Musical' films (substring match) by weighted score with the global prior.
WITH s AS (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
     c AS (SELECT avg(rating) AS c FROM ratings),
     w AS (SELECT s.movie_id, m.title, n_ratings, mean_rating,
                  n_ratings / (n_ratings + 30) * mean_rating + 30 / (n_ratings + 30) * c AS weighted_score
           FROM s JOIN movies m ON m.movie_id = s.movie_id, c
           WHERE n_ratings > 30 AND coalesce(contains(m.genres, 'Musical'), false))
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, mean_rating, weighted_score
FROM w ORDER BY weighted_score DESC, movie_id LIMIT 10
