-- Tag scores by tag name and value.
-- uses: stored_profile
SELECT user_id, tag, tag_value, score
FROM stored_profile UNPIVOT (tag_value FOR tag IN (city, district, block, community, bedrooms, price))
WHERE kind = 'tag' AND tag_value <> ''
