-- Titles held by two or more catalogued films.
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
