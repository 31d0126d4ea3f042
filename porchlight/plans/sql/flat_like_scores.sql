-- Tag scores after 5 points for every tag of every liked own listing.
-- uses: stored_tags, liked_listings, own_tag_values
SELECT user_id, tag, tag_value, sum(score)::BIGINT AS score
FROM (
    SELECT * FROM stored_tags
    UNION ALL
    SELECT user_id::VARCHAR, tag, tag_value, 5 FROM liked_listings JOIN own_tag_values USING (inventory_id)
    WHERE is_marketing = 0
)
GROUP BY ALL
