-- Dense 0-based ascending position of every rated film id.
SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx FROM (SELECT DISTINCT movie_id FROM ratings)
