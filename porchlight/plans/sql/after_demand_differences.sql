-- The profile after the values that are new in each user's demand.
-- uses: stored_profile, paired_demands
WITH previous AS (
    SELECT p.*, concat(tier) AS price
    FROM (
        SELECT user_id, concat(doc ->> 'cityId') AS city, concat(doc ->> 'districtId') AS district,
               concat(doc ->> 'blockId') AS block, concat(doc ->> 'bedrooms') AS bedrooms,
               concat(doc ->> 'lowerPrice') AS low, concat(doc ->> 'upperPrice') AS high
        FROM cell_objects WHERE col_family = 'dimension' AND qualifier = 'userDemand'
    ) p LEFT JOIN tiers t ON t.low::VARCHAR = p.low AND t.high::VARCHAR = p.high
), due AS (
    SELECT user_id::VARCHAR AS user_id, city, districts AS district, blocks AS block, bedrooms, low, high, price
    FROM demand_forms WHERE first_of_user
    EXCEPT SELECT * FROM previous
), novel AS (
    SELECT user_id, tag, unnest(string_split(entries, ';')) AS tag_value
    FROM due UNPIVOT (entries FOR tag IN (city, district, block, bedrooms, price))
    EXCEPT
    SELECT user_id, tag, unnest(string_split(entries, ';'))
    FROM previous UNPIVOT (entries FOR tag IN (city, district, block, bedrooms, price))
)
SELECT user_id, kind, city, district, block, community, bedrooms, price, sum(score)::BIGINT AS score
FROM (
    SELECT * FROM stored_profile
    UNION ALL
    SELECT user_id::VARCHAR, 'need', city, district, block, '', bedrooms, price, n FROM paired_demands
    WHERE user_id::VARCHAR IN (SELECT user_id FROM due)
    UNION ALL
    SELECT user_id, 'tag',
           if(tag = 'city', tag_value, '') AS city, if(tag = 'district', tag_value, '') AS district,
           if(tag = 'block', tag_value, '') AS block, if(tag = 'community', tag_value, '') AS community,
           if(tag = 'bedrooms', tag_value, '') AS bedrooms, if(tag = 'price', tag_value, '') AS price,
           if(tag IN ('city', 'district'), 0, 20)
    FROM novel WHERE tag_value NOT IN ('', '0')
)
GROUP BY ALL
