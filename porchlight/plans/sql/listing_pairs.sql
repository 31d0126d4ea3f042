-- How many users viewed both of two listings.
-- uses: holdings
SELECT a.item_id, b.item_id AS other_id, count(*) AS co_count
FROM holdings a JOIN holdings b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY ALL
