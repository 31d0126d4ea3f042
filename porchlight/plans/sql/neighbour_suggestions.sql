-- Own listings, and those of neighbours who share more than one.
-- uses: user_pairs
SELECT user_id, '0' AS neighbour_id, 0::BIGINT AS similarity, item_id, coalesce(cnt, 0) AS cnt
FROM clean_history WHERE feed = 'listing' AND user_id IN (SELECT user_id FROM user_pairs)
UNION ALL
SELECT p.user_id, p.other_id, p.similarity, h.item_id, h.cnt
FROM user_pairs p JOIN holdings h ON h.user_id = p.other_id
WHERE p.similarity > 1
QUALIFY row_number() OVER (PARTITION BY p.user_id, h.item_id ORDER BY p.similarity DESC, p.other_id) = 1
