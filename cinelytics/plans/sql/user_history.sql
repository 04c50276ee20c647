-- User 1's catalogued ratings with titles and their count.
WITH h AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres
           FROM ratings r JOIN movies m ON m.movie_id = r.movie_id WHERE r.user_id = 1)
SELECT *, (SELECT count(*) FROM h) AS n_rated FROM h
