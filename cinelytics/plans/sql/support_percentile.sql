-- Linearly interpolated 70th percentile of ratings per film.
SELECT quantile_cont(n, 0.7)::DOUBLE AS percentile
FROM (SELECT movie_id, count(rating) AS n FROM ratings GROUP BY movie_id)
