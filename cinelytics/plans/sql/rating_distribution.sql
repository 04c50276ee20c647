-- Rows per rating value and its share of all non-null rows, one decimal, halves to even.
WITH c AS (SELECT rating, count(*) AS n_rows FROM ratings WHERE rating IS NOT NULL GROUP BY rating)
SELECT rating, n_rows,
       round_even((CAST(n_rows AS DOUBLE) * 100 / (SELECT sum(n_rows) FROM c)) * 10, 0) / 10 AS perc_total
FROM c
