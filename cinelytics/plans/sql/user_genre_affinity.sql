WITH considered AS (SELECT user_id, rating, genres FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL),
totals AS (SELECT user_id, count(*) AS n FROM considered GROUP BY user_id),
members AS (SELECT user_id, rating, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM considered)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) / any_value(n) AS share
FROM members JOIN totals USING (user_id) WHERE genre <> '' GROUP BY user_id, genre
