-- Test by the seed-42 bucket, then validation by the seed-43 bucket among the rest.
WITH k AS (SELECT *, user_id || ':' || movie_id || ':' || (epoch_us(rated_at) // 1000000) AS k FROM ratings)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN ('0x' || substr(md5('42:' || k), 1, 8))::BIGINT % 100 < 20 THEN 'test'
            WHEN ('0x' || substr(md5('43:' || k), 1, 8))::BIGINT % 100 < 20 THEN 'validation'
            ELSE 'train' END AS split
FROM k
