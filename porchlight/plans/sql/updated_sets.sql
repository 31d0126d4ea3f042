-- The stored sets after an update.
-- uses: current_sets
SELECT * FROM current_sets QUALIFY bool_or(is_new) OVER (PARTITION BY user_id, source)
UNION ALL
SELECT *, false FROM stored_sets ANTI JOIN (SELECT * FROM current_sets WHERE is_new) USING (user_id, source)
