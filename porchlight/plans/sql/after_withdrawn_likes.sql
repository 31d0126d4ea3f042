-- Tag scores after the places of withdrawn likes have decayed.
-- uses: stored_tags, own_tag_values
SELECT user_id, tag, tag_value, coalesce(if(hit, floor(score - score * 0.1::DOUBLE)::BIGINT, score), 0) AS score
FROM stored_tags FULL JOIN (
    SELECT DISTINCT user_id::VARCHAR AS user_id, tag, tag_value, true AS hit
    FROM member_likes JOIN own_tag_values USING (inventory_id)
    WHERE status = 0 AND a_id = 0 AND user_id IS NOT NULL AND tag IN ('block', 'community')
) USING (user_id, tag, tag_value)
