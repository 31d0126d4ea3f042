-- The profile as canonical JSON cells.
-- uses: stored_tags
SELECT user_id AS row_key, 'tags' AS col_family, tag AS qualifier,
       '{' || string_agg(to_json(tag_value) || ':"' || score || '"', ',' ORDER BY tag_value) || '}' AS cell_value
FROM stored_tags GROUP BY user_id, tag
UNION ALL
SELECT user_id, 'needs', 'actionNeeds', '{' || string_agg('"' || n || '":' || need, ',' ORDER BY n) || '}'
FROM (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY city, district, block, community, bedrooms, price) - 1 AS n,
           concat('{',
                  '"city":' || to_json(nullif(city, '')) || ',', '"district":' || to_json(nullif(district, '')) || ',',
                  '"block":' || to_json(nullif(block, '')) || ',',
                  '"community":' || to_json(nullif(community, '')) || ',',
                  '"bedrooms":' || to_json(nullif(bedrooms, '')) || ',',
                  '"price":' || to_json(nullif(price, '')) || ',',
                  '"cnt":"', score, '"}') AS need
    FROM stored_profile WHERE kind = 'need'
)
GROUP BY user_id
