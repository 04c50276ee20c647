WITH r AS (SELECT * FROM ratings UNION ALL SELECT * FROM new_ratings),
k AS (SELECT * FROM new_movies UNION ALL SELECT * FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM new_movies)),
whole AS (SELECT avg(rating) AS c, max(rated_at) AS t FROM r),
films AS (SELECT movie_id, min(rated_at) AS first_rated_at, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM r GROUP BY movie_id),
scored AS (SELECT *, n_ratings / (n_ratings + 30) * mean_rating + 30 / (n_ratings + 30) * c AS weighted_score
           FROM films JOIN k USING (movie_id), whole WHERE n_ratings > 30 AND first_rated_at >= t - INTERVAL 2160 HOUR)
SELECT row_number() OVER (ORDER BY weighted_score DESC, movie_id) AS rank, movie_id, title, first_rated_at, n_ratings, mean_rating,
       weighted_score, genres FROM scored ORDER BY rank LIMIT 10
