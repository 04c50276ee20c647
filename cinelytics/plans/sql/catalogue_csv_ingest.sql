-- Valid catalogue upload lines parsed as three CSV fields.
WITH l AS (SELECT file_name, received_at, line_no,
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
WHERE ok AND regexp_full_match(a, '[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL AND b <> '' AND c <> ''
