-- Per-user activity profile.
SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT movie_id) AS n_movies, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
