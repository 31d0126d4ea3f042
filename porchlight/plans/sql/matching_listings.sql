-- The ten listings on sale that carry the most of a user's points, in each of their cities.
-- uses: stored_tags, listing_tags, all_listings
WITH on_sale AS (
    SELECT t.* FROM listing_tags t JOIN all_listings USING (inventory_id, is_marketing)
    WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
      AND (is_marketing = 1 OR inventory_id IN (SELECT id FROM inventory WHERE status = 2))
), described AS (
    SELECT * FROM (SELECT *, city AS home FROM on_sale)
    UNPIVOT (tag_value FOR tag IN (city, district, block, community, bedrooms, price))
), scored AS (
    SELECT user_id, home AS city, inventory_id, is_marketing, sum(score)::BIGINT AS score
    FROM stored_tags s JOIN described USING (tag, tag_value)
    WHERE score > 0 AND home IN (SELECT tag_value FROM stored_tags c WHERE c.tag = 'city' AND c.user_id = s.user_id)
    GROUP BY ALL
)
SELECT user_id, city,
       (row_number() OVER (PARTITION BY user_id, city ORDER BY score DESC, is_marketing, inventory_id))::INT AS rank,
       inventory_id, is_marketing, score
FROM scored QUALIFY rank <= 10
