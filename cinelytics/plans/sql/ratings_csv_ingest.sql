-- Valid ratings upload lines of the first delivery of each file.
WITH f AS (SELECT file_name, min(received_at) AS received_at FROM rating_files GROUP BY file_name),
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
  AND regexp_full_match(d, '[0-9]+') AND TRY_CAST(d AS BIGINT) <= 253402300799
