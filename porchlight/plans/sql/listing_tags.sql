-- The six tags of every listing.
-- uses: price_tiers
SELECT inventory_id, is_marketing, concat(city_id) AS city, concat(district_id) AS district, concat(block_id) AS block,
       concat(community_id) AS community, concat(bedrooms) AS bedrooms, concat(profile_tier) AS price
FROM (
    SELECT i.id AS inventory_id, 0 AS is_marketing, c.city_id, c.district_id, c.block_id, h.community_id, h.bedrooms
    FROM inventory i LEFT JOIN house h ON h.id = i.house_id LEFT JOIN community c ON c.id = h.community_id
    UNION ALL
    SELECT id, 1, city_id, district_id, block_id, community_id, bedrooms FROM marketing_inventory
) JOIN price_tiers USING (inventory_id, is_marketing)
