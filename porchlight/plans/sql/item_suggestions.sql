-- The ten unseen listings that co-occur most with a user's own.
-- uses: listing_pairs
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank, item_id, score
FROM (
    SELECT h.user_id, p.other_id AS item_id, sum(p.co_count)::BIGINT AS score
    FROM holdings h JOIN listing_pairs p USING (item_id) GROUP BY 1, 2
) ANTI JOIN holdings USING (user_id, item_id)
QUALIFY rank <= 10
