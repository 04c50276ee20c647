-- Per rating day: on-time rows, their ratings and mean, and late rows (arrived 48 hours or more after the day ended).
WITH r AS (SELECT rating, CAST(rated_at AS DATE) AS day,
                  loaded_at >= CAST(CAST(rated_at AS DATE) AS TIMESTAMPTZ) + INTERVAL 72 HOUR AS late
           FROM ratings)
SELECT day, count(*) FILTER (WHERE NOT late) AS n_rows, count(rating) FILTER (WHERE NOT late) AS n_ratings,
       avg(rating) FILTER (WHERE NOT late) AS mean_rating, count(*) FILTER (WHERE late) AS n_late
FROM r GROUP BY day
