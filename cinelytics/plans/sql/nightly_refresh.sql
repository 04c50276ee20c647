-- Popularity chart over the merged ratings and the merged catalogue.
WITH mr AS (WITH up AS (WITH f AS (SELECT file_name, min(received_at) AS received_at FROM rating_files GROUP BY file_name),
     l AS (SELECT r.file_name, r.received_at, r.line_no,
                  regexp_replace(regexp_replace(r.line, '^\x{FEFF}', ''), '\r$', '') AS t
           FROM rating_files r JOIN f ON f.file_name = r.file_name AND f.received_at = r.received_at),
     p AS (SELECT *, string_split(t, ',') AS parts FROM l WHERE t <> '' AND t <> 'userId,movieId,rating,timestamp'),
     q AS (SELECT file_name, received_at, line_no, len(parts) AS n,
                  trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS b, trim(parts[3], ' ') AS c, trim(parts[4], ' ') AS d
           FROM p)
SELECT CAST(a AS BIGINT) AS user_id, CAST(b AS BIGINT) AS movie_id, CAST(c AS DOUBLE) AS rating,
       to_timestamp(CAST(d AS BIGINT)) AS rated_at, received_at AS loaded_at, file_name, line_no
FROM q
WHERE n = 4
  AND regexp_full_match(a, '[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(b, '[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(c, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(c AS DOUBLE) BETWEEN 0.5 AND 5.0
  AND regexp_full_match(d, '[0-9]+') AND TRY_CAST(d AS BIGINT) <= 253402300799),
     allr AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ratings
              UNION ALL SELECT user_id, movie_id, rating, rated_at, loaded_at FROM up)
SELECT user_id, movie_id, max(rating) AS rating, max(rated_at) AS rated_at, max(loaded_at) AS loaded_at
FROM allr GROUP BY user_id, movie_id),
     mc AS (WITH up AS (WITH l AS (SELECT file_name, received_at, line_no,
                  regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
           FROM movie_files),
     p AS (SELECT *, regexp_extract(t, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
                                    ['a', 'b', 'c']) AS g,
                  regexp_full_match(t, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') AS ok
           FROM l WHERE t <> '' AND t <> 'movieId,title,genres'),
     u AS (SELECT file_name, received_at, line_no, ok,
                  CASE WHEN starts_with(g.a, '"') THEN replace(g.a[2:-2], '""', '"') ELSE g.a END AS a,
                  CASE WHEN starts_with(g.b, '"') THEN replace(g.b[2:-2], '""', '"') ELSE g.b END AS b,
                  CASE WHEN starts_with(g.c, '"') THEN replace(g.c[2:-2], '""', '"') ELSE g.c END AS c
           FROM p)
SELECT CAST(a AS BIGINT) AS movie_id, b AS title, c AS genres, received_at, file_name, line_no
FROM u
WHERE ok AND regexp_full_match(a, '[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL AND b <> '' AND c <> ''),
     v AS (SELECT movie_id, title, genres, 0 AS origin, NULL::TIMESTAMPTZ AS received_at, 0 AS line_no FROM movies
           UNION ALL SELECT movie_id, title, genres, 1, received_at, line_no FROM up),
     r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY origin DESC, received_at DESC NULLS LAST, line_no DESC) AS rn FROM v)
SELECT movie_id, title, genres FROM r WHERE rn = 1),
     s AS (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM mr GROUP BY movie_id),
     c AS (SELECT avg(rating) AS c FROM mr),
     w AS (SELECT s.movie_id, k.title, k.genres, n_ratings, mean_rating,
                  n_ratings / (n_ratings + 30) * mean_rating + 30 / (n_ratings + 30) * c AS weighted_score
           FROM s JOIN mc k ON k.movie_id = s.movie_id, c WHERE n_ratings > 30)
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, mean_rating, weighted_score, genres
FROM w ORDER BY weighted_score DESC, movie_id LIMIT 10
