-- The tag values of own listings that can be scored.
-- uses: listing_tags
SELECT inventory_id, tag, tag_value
FROM listing_tags UNPIVOT (tag_value FOR tag IN (city, district, block, community, bedrooms, price))
WHERE is_marketing = 0 AND tag_value NOT IN ('', '0')
