-- Count and mean of all non-null ratings.
SELECT count(rating) AS n_ratings, avg(rating) AS global_mean FROM ratings
