-- How many listings two users share.
-- uses: holdings
SELECT a.user_id, b.user_id AS other_id, count(*) AS similarity
FROM holdings a JOIN holdings b ON a.item_id = b.item_id AND a.user_id <> b.user_id
GROUP BY ALL
