-- Pairs rated more than once, with spread of values and times.
SELECT user_id, movie_id, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT rating, rated_at, loaded_at FROM ratings x
                                        WHERE x.user_id = r.user_id AND x.movie_id = r.movie_id)) AS n_exact_copies,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings r GROUP BY user_id, movie_id HAVING count(*) >= 2
