-- Seeded MD5 split: test when the bucket of '42:' || key is below 20.
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || movie_id || ':' || (epoch_us(rated_at) // 1000000)), 1, 8))::BIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM ratings
