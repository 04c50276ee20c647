WITH standard AS (SELECT unnest(['Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
    'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'IMAX', 'Music', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western']) AS genre)
SELECT movie_id, genre, title, genres FROM movies, standard
WHERE contains(genres, genre) AND NOT list_contains(string_split(genres, '|'), genre)
