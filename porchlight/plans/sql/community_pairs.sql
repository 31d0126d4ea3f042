-- How many users viewed both of two communities.
-- uses: feed_pairs
SELECT item_id, other_id, co_count FROM feed_pairs WHERE feed = 'community'
