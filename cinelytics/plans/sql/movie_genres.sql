-- One row per film and distinct non-empty genre element.
SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL) WHERE g <> ''
