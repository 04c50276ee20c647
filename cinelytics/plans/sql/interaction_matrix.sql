-- Train and test cells with the largest rating per pair and positions over the whole table.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM ratings)),
     f AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx FROM (SELECT DISTINCT movie_id FROM ratings)),
     s AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || movie_id || ':' || (epoch_us(rated_at) // 1000000)), 1, 8))::BIGINT % 100 < 20
                          THEN 'test' ELSE 'train' END AS split
           FROM ratings WHERE rating IS NOT NULL)
SELECT split, user_id, movie_id, u.user_idx, f.movie_idx, max(rating) AS rating
FROM s JOIN u USING (user_id) JOIN f USING (movie_id)
GROUP BY split, user_id, movie_id, u.user_idx, f.movie_idx
