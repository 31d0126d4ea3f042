-- The index rows of own listings.
-- uses: price_tiers, best_grades
SELECT i.id AS inventory_id, i.city_id, c.district_id, c.block_id, h.community_id, h.bedrooms, i.price,
       t.index_tier AS price_tier, coalesce(g.inventory_type, '0') AS inventory_type,
       coalesce(g.inventory_type_id, 0) AS inventory_type_id, i.is_real, i.status, i.survey_status, i.updated_at,
       0 AS is_marketing, i.provider_id
FROM inventory i
JOIN price_tiers t ON t.inventory_id = i.id AND t.is_marketing = 0
LEFT JOIN house h ON h.id = i.house_id
LEFT JOIN community c ON c.id = h.community_id
LEFT JOIN best_grades g ON g.inventory_id = i.id
WHERE i.created_at IS NOT NULL AND i.updated_at IS NOT NULL
