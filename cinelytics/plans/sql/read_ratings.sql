-- Ratings reduced to user, film and rating; every row kept.
SELECT user_id, movie_id, rating FROM ratings
