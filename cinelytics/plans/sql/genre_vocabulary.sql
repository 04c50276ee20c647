-- Distinct non-empty genre elements.
SELECT DISTINCT g AS genre FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL) WHERE g <> ''
