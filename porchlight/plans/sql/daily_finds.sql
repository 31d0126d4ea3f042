-- The days on which each visit and link is new.
-- uses: daily_sets, stored_sets
WITH RECURSIVE lists AS (
    SELECT user_id, source, p_dt, list(inventory_id) AS ids,
           row_number() OVER (PARTITION BY user_id, source ORDER BY p_dt) AS n
    FROM daily_sets GROUP BY user_id, source, p_dt
), walk AS (
    SELECT l.user_id, l.source, 0::BIGINT AS n, coalesce(s.ids, []) AS held
    FROM lists l LEFT JOIN (SELECT user_id, source, list(inventory_id) AS ids FROM stored_sets GROUP BY ALL) s
      ON s.user_id = l.user_id::VARCHAR AND s.source = l.source
    WHERE l.n = 1
    UNION ALL
    SELECT l.user_id, l.source, l.n, if(list_has_all(w.held, l.ids), w.held, l.ids)
    FROM walk w JOIN lists l ON l.user_id = w.user_id AND l.source = w.source AND l.n = w.n + 1
)
SELECT user_id, source, p_dt, inventory_id
FROM (
    SELECT l.user_id, l.source, l.p_dt, unnest(l.ids) AS inventory_id, w.held
    FROM walk w JOIN lists l ON l.user_id = w.user_id AND l.source = w.source AND l.n = w.n + 1
)
WHERE NOT list_contains(held, inventory_id)
