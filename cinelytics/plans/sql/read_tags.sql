-- Tags exactly as stored.
SELECT user_id, movie_id, tag, tagged_at FROM tags
