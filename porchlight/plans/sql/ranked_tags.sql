-- Each user's values of each tag by score.
-- uses: stored_tags
SELECT *, (row_number() OVER (PARTITION BY user_id, tag ORDER BY score DESC, tag_value))::INT AS rank FROM stored_tags
