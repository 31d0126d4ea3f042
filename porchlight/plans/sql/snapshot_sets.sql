-- The visited and linked listings of one snapshot.
-- uses: daily_sets
SELECT user_id, source, inventory_id FROM daily_sets WHERE p_dt = DATE '2024-03-09'
