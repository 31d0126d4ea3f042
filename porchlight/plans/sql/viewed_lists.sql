-- Each user's history as one list.
-- uses: clean_history
SELECT user_id, list({'item_id': item_id, 'cnt': cnt} ORDER BY item_id, cnt NULLS FIRST) AS viewed,
       count(*) AS n_rows, count(DISTINCT item_id) AS n_items
FROM clean_history WHERE feed = 'listing' GROUP BY user_id
