-- The 30 freshest listings that fit each user's strongest need.
-- uses: ranked_needs, own_index
WITH strongest AS (
    SELECT * FROM ranked_needs WHERE cnt > 0 AND city NOT IN ('', '0')
    QUALIFY cnt_rank = min(cnt_rank) OVER (PARTITION BY user_id)
), on_sale AS (
    SELECT inventory_id, is_marketing, city_id, district_id, block_id, community_id, bedrooms, price_tier, updated_at
    FROM own_index WHERE status = 2
    UNION ALL
    SELECT id, 1, city_id, district_id, block_id, community_id, bedrooms, index_tier, updated_at
    FROM marketing_inventory JOIN price_tiers ON inventory_id = id AND is_marketing = 1
    WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, is_marketing, inventory_id))::INT AS rank,
       inventory_id, is_marketing
FROM strongest n JOIN on_sale l ON n.city = l.city_id::VARCHAR
WHERE n.district IN ('', '0', l.district_id::VARCHAR) AND n.block IN ('', '0', l.block_id::VARCHAR)
  AND n.community IN ('', '0', l.community_id::VARCHAR) AND n.price IN ('', '0', l.price_tier::VARCHAR)
  AND (n.bedrooms IN ('', '0') OR list_contains(string_split(n.bedrooms, ';'), l.bedrooms::VARCHAR))
QUALIFY rank <= 30
