-- Highest non-null rating per (user, film); null when all are null.
SELECT user_id, movie_id, max(rating) AS rating FROM ratings GROUP BY user_id, movie_id
