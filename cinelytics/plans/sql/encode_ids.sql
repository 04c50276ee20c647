-- Position triples of rows with a rating.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM ratings)),
     f AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx FROM (SELECT DISTINCT movie_id FROM ratings))
SELECT u.user_idx, f.movie_idx, r.rating
FROM ratings r JOIN u USING (user_id) JOIN f USING (movie_id) WHERE r.rating IS NOT NULL
