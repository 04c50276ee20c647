-- Profile of each of the three split labels.
WITH k AS (SELECT *, user_id || ':' || movie_id || ':' || (epoch_us(rated_at) // 1000000) AS k FROM ratings),
     s AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || k), 1, 8))::BIGINT % 100 < 20 THEN 'test'
                          WHEN ('0x' || substr(md5('43:' || k), 1, 8))::BIGINT % 100 < 20 THEN 'validation'
                          ELSE 'train' END AS split FROM k)
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       max(rating) AS max_rating
FROM s GROUP BY split
