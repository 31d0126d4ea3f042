-- The listing history whose ids are numbers.
-- uses: clean_history
SELECT user_id::BIGINT AS user_id, item_id::BIGINT AS item_id, cnt FROM clean_history
WHERE feed = 'listing' AND regexp_full_match(user_id, '[0-9]{1,18}') AND regexp_full_match(item_id, '[0-9]{1,18}')
