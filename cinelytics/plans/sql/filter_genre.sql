-- Catalogued films whose genre text contains 'Musical'.
SELECT movie_id, title, genres FROM movies WHERE contains(genres, 'Musical')
