-- The ten best unseen listings from neighbours.
-- uses: neighbour_suggestions
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, cnt DESC, item_id))::INT AS rank,
       item_id, neighbour_id, similarity, cnt
FROM neighbour_suggestions ANTI JOIN holdings USING (user_id, item_id)
QUALIFY rank <= 10
