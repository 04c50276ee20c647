-- Catalogued rows of the seed's audience, once per audience entry.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, m.title FROM ratings r JOIN movies m ON m.movie_id = r.movie_id),
     a AS (SELECT user_id FROM j WHERE title = 'The Long Harbor (1994)')
SELECT j.user_id, j.movie_id, j.rating, j.title FROM a JOIN j ON a.user_id = j.user_id
