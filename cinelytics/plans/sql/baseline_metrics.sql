-- Errors of the train-mean and film-mean predictors on test rows, raw and rounded.
WITH s AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || movie_id || ':' || (epoch_us(rated_at) // 1000000)), 1, 8))::BIGINT % 100 < 20
                          THEN 'test' ELSE 'train' END AS split
           FROM ratings WHERE rating IS NOT NULL),
     tm AS (SELECT avg(rating) AS tm FROM s WHERE split = 'train'),
     fm AS (SELECT movie_id, avg(rating) AS fm FROM s WHERE split = 'train' GROUP BY movie_id),
     t AS (SELECT s.rating AS y, tm.tm AS train_mean, coalesce(fm.fm, tm.tm) AS movie_mean
           FROM s LEFT JOIN fm USING (movie_id), tm WHERE s.split = 'test'),
     p AS (SELECT 'train_mean' AS predictor, false AS rounded, y, train_mean AS p FROM t
           UNION ALL SELECT 'train_mean', true, y, round_even(train_mean, 0) FROM t
           UNION ALL SELECT 'movie_mean', false, y, movie_mean FROM t
           UNION ALL SELECT 'movie_mean', true, y, round_even(movie_mean, 0) FROM t)
SELECT predictor, rounded, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM p GROUP BY predictor, rounded
