-- The profile after new likes.
-- uses: stored_profile, new_item_gains
SELECT user_id, kind, city, district, block, community, bedrooms, price, sum(score)::BIGINT AS score
FROM (
    SELECT * FROM stored_profile
    UNION ALL
    SELECT * EXCLUDE (source) FROM new_item_gains WHERE source IN ('like', 'marketing_like')
)
GROUP BY ALL
