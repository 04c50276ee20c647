-- Every rating row with dense user and film positions.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM ratings)),
     f AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx FROM (SELECT DISTINCT movie_id FROM ratings))
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, u.user_idx, f.movie_idx
FROM ratings r JOIN u USING (user_id) JOIN f USING (movie_id)
