-- The listings that each user likes.
SELECT DISTINCT * FROM (
    SELECT user_id, inventory_id, 0 AS is_marketing FROM member_likes WHERE status = 1 AND (a_id = 0 OR a_id IS NULL)
    UNION ALL
    SELECT l.user_id, a.inventory_id, a.resource - 1 FROM member_likes l JOIN article a ON a.id = l.a_id
    WHERE l.status = 1 AND l.a_id <> 0 AND a.resource IN (1, 2)
)
WHERE user_id IS NOT NULL AND inventory_id IS NOT NULL
