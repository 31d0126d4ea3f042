-- The current likes, visits and links, with whether each is new.
-- uses: liked_listings, snapshot_sets, stored_sets
SELECT c.*, s.user_id IS NULL AS is_new
FROM (
    SELECT user_id::VARCHAR AS user_id, if(is_marketing = 1, 'marketing_like', 'like') AS source, inventory_id
    FROM liked_listings
    UNION ALL
    SELECT user_id::VARCHAR, source, inventory_id FROM snapshot_sets
) c LEFT JOIN stored_sets s USING (user_id, source, inventory_id)
