-- The fully numeric listing history.
-- uses: numeric_history
SELECT user_id, item_id, cnt AS rating FROM numeric_history WHERE cnt IS NOT NULL
