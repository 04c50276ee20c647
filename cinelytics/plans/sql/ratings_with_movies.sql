-- Ratings of catalogued films with title and genres.
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.loaded_at, m.title, m.genres
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
