WITH folded AS (SELECT movie_id, user_id, trim(regexp_replace(lower(tag), '[\s\x{85}\p{Z}]+', ' ', 'g')) AS tag FROM tags),
used AS (SELECT movie_id, tag, count(*) AS n_uses, count(DISTINCT user_id) AS n_users FROM folded WHERE tag <> '' GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_uses DESC, tag) AS rank, tag, n_uses, n_users FROM used
