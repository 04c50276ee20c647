-- Catalogue with one 0/1 substring flag per standard genre.
SELECT movie_id, title, genres,
       CAST(coalesce(contains(genres, 'Action'), false) AS INTEGER) AS g_action,
       CAST(coalesce(contains(genres, 'Adventure'), false) AS INTEGER) AS g_adventure,
       CAST(coalesce(contains(genres, 'Animation'), false) AS INTEGER) AS g_animation,
       CAST(coalesce(contains(genres, 'Children'), false) AS INTEGER) AS g_children,
       CAST(coalesce(contains(genres, 'Comedy'), false) AS INTEGER) AS g_comedy,
       CAST(coalesce(contains(genres, 'Crime'), false) AS INTEGER) AS g_crime,
       CAST(coalesce(contains(genres, 'Documentary'), false) AS INTEGER) AS g_documentary,
       CAST(coalesce(contains(genres, 'Drama'), false) AS INTEGER) AS g_drama,
       CAST(coalesce(contains(genres, 'Fantasy'), false) AS INTEGER) AS g_fantasy,
       CAST(coalesce(contains(genres, 'Film-Noir'), false) AS INTEGER) AS g_film_noir,
       CAST(coalesce(contains(genres, 'Horror'), false) AS INTEGER) AS g_horror,
       CAST(coalesce(contains(genres, 'IMAX'), false) AS INTEGER) AS g_imax,
       CAST(coalesce(contains(genres, 'Music'), false) AS INTEGER) AS g_music,
       CAST(coalesce(contains(genres, 'Musical'), false) AS INTEGER) AS g_musical,
       CAST(coalesce(contains(genres, 'Mystery'), false) AS INTEGER) AS g_mystery,
       CAST(coalesce(contains(genres, 'Romance'), false) AS INTEGER) AS g_romance,
       CAST(coalesce(contains(genres, 'Sci-Fi'), false) AS INTEGER) AS g_sci_fi,
       CAST(coalesce(contains(genres, 'Thriller'), false) AS INTEGER) AS g_thriller,
       CAST(coalesce(contains(genres, 'War'), false) AS INTEGER) AS g_war,
       CAST(coalesce(contains(genres, 'Western'), false) AS INTEGER) AS g_western
FROM movies
