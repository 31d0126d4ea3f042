-- The profile after each need in a demand's city has decayed itself and its tag values.
-- uses: stored_profile
WITH needs AS (
    SELECT * EXCLUDE (score) FROM stored_profile p
    WHERE kind = 'need'
      AND EXISTS (FROM member_demand d WHERE d.user_id::VARCHAR = p.user_id AND d.city_id::VARCHAR = p.city)
), counted AS (
    SELECT user_id, kind, city, district, block, community, bedrooms, price, sum(score)::BIGINT AS start,
           sum(hit)::BIGINT AS hits
    FROM (
        SELECT *, 0 AS hit FROM stored_profile
        UNION ALL
        SELECT *, 0, 1 FROM needs
        UNION ALL
        SELECT user_id, 'tag',
               if(tag = 'city', tag_value, '') AS city, if(tag = 'district', tag_value, '') AS district,
               if(tag = 'block', tag_value, '') AS block, if(tag = 'community', tag_value, '') AS community,
               if(tag = 'bedrooms', tag_value, '') AS bedrooms, if(tag = 'price', tag_value, '') AS price,
               0, 1
        FROM needs UNPIVOT (tag_value FOR tag IN (city, district, block, community, bedrooms, price))
        WHERE tag_value NOT IN ('', '0')
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (start, hits),
       list_reduce([start] || range(hits), lambda s, step: floor(s - s * 0.1::DOUBLE)::BIGINT) AS score
FROM counted
