-- How many users have both of two items, in each feed.
-- uses: clean_history
SELECT feed, a.item_id, b.item_id AS other_id, count(DISTINCT user_id) AS co_count
FROM clean_history a JOIN clean_history b USING (feed, user_id)
WHERE a.item_id <> b.item_id
GROUP BY ALL
