-- How far the co-occurrence jobs reach.
-- uses: listing_pairs, user_pairs
SELECT count(*) AS n_lines,
       count(*) - (SELECT count(*) FROM clean_history WHERE feed = 'listing') AS n_rejected,
       (SELECT count(DISTINCT user_id) FROM holdings) AS n_users,
       (SELECT count(DISTINCT item_id) FROM holdings) AS n_items,
       (SELECT count(DISTINCT item_id) FROM listing_pairs) AS items_with_neighbours,
       (SELECT count(DISTINCT user_id) FROM user_pairs) AS users_with_neighbours,
       (SELECT count(DISTINCT user_id) FROM user_pairs WHERE similarity > 1) AS users_with_suggestions
FROM history_lines WHERE feed = 'listing'
