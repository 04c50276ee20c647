-- Top 10 titles rated by the seed's audience, ties by title.
WITH j AS (SELECT r.user_id, m.title FROM ratings r JOIN movies m ON m.movie_id = r.movie_id WHERE m.title IS NOT NULL),
     a AS (SELECT user_id FROM j WHERE title = 'The Long Harbor (1994)'),
     c AS (SELECT j.title, count(*) AS n_rows FROM a JOIN j ON a.user_id = j.user_id GROUP BY j.title)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, title) AS INTEGER) AS rank, title, n_rows,
       round_even((CAST(n_rows AS DOUBLE) * 100 / (SELECT max(n_rows) FROM c)) * 10, 0) / 10 AS perc_who_watched
FROM c ORDER BY n_rows DESC, title LIMIT 10
