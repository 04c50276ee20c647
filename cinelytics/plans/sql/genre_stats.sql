-- Member films, their non-null ratings and mean per genre element.
WITH mg AS (SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL) WHERE g <> '')
SELECT genre, (SELECT count(*) FROM mg x WHERE x.genre = mg.genre) AS n_movies,
       count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating
FROM mg LEFT JOIN ratings r ON r.movie_id = mg.movie_id
GROUP BY genre
