-- What each new like, visit and link adds to the profile.
-- uses: current_sets, listing_tags
WITH actions AS (
    SELECT source, user_id, concat(city) AS city, concat(district) AS district, concat(block) AS block,
           concat(community) AS community, concat(bedrooms) AS bedrooms, concat(price) AS price
    FROM current_sets s LEFT JOIN listing_tags t
      ON t.inventory_id = s.inventory_id AND t.is_marketing = (source = 'marketing_like')::INT
    WHERE is_new
)
SELECT source, user_id, 'tag' AS kind,
       if(tag = 'city', tag_value, '') AS city, if(tag = 'district', tag_value, '') AS district,
       if(tag = 'block', tag_value, '') AS block, if(tag = 'community', tag_value, '') AS community,
       if(tag = 'bedrooms', tag_value, '') AS bedrooms, if(tag = 'price', tag_value, '') AS price,
       CASE WHEN tag IN ('city', 'district') THEN 0 WHEN source = 'visit' THEN 50 WHEN source = 'link' THEN 30
            ELSE 5 END AS score
FROM actions UNPIVOT (tag_value FOR tag IN (city, district, block, community, bedrooms, price))
WHERE tag_value NOT IN ('', '0')
UNION ALL
SELECT source, user_id, 'need', city, district, block, community, bedrooms, price, 1 FROM actions
