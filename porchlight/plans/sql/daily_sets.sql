-- The visited and linked listings of every snapshot.
SELECT DISTINCT user_id, source, p_dt, entry::BIGINT AS inventory_id
FROM (
    SELECT user_id, 'visit' AS source, p_dt, unnest(string_split(max(visit_item_invs_a), ',')) AS entry
    FROM user_daily GROUP BY user_id, p_dt
    UNION ALL
    SELECT user_id, 'link', p_dt, unnest(string_split(max(link_invs_a), ',')) FROM user_daily GROUP BY user_id, p_dt
)
WHERE user_id IS NOT NULL AND regexp_full_match(entry, '[0-9]{1,18}')
