-- Top 10 films per vocabulary genre, membership by substring, global prior.
WITH s AS (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
     c AS (SELECT avg(rating) AS c FROM ratings),
     v AS (SELECT DISTINCT g AS genre FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL) WHERE g <> ''),
     w AS (SELECT v.genre, s.movie_id, m.title, n_ratings, mean_rating,
                  n_ratings / (n_ratings + 30) * mean_rating + 30 / (n_ratings + 30) * c AS weighted_score
           FROM s JOIN movies m ON m.movie_id = s.movie_id JOIN v ON contains(m.genres, v.genre), c
           WHERE n_ratings > 30),
     r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY weighted_score DESC, movie_id) AS rn FROM w)
SELECT genre, CAST(rn AS INTEGER) AS rank, movie_id, title, n_ratings, mean_rating, weighted_score
FROM r WHERE rn <= 10
