-- Each distinct ratings row once.
SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings
