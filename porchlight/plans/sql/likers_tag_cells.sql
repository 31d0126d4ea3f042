-- Three tag cells of the users who have an active like.
-- uses: merged_writes
SELECT row_key, qualifier, cell_value FROM merged_writes
WHERE col_family = 'tags' AND qualifier IN ('block', 'bedrooms', 'price')
  AND row_key IN (SELECT user_id::VARCHAR FROM member_likes WHERE status = 1)
