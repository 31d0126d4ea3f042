-- Each user's distinct listings with their highest count.
-- uses: clean_history
SELECT user_id, item_id, max(coalesce(cnt, 0)) AS cnt FROM clean_history WHERE feed = 'listing' GROUP BY ALL
