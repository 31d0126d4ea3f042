-- The profile after changed demands: each row keeps what it gained since the last reset that hit it.
-- uses: stored_profile, changed_demands, expanded_demands
WITH due AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY city_id) AS turn
    FROM demand_forms SEMI JOIN changed_demands USING (demand_id)
), needs AS (
    SELECT *, 0 AS turn FROM stored_profile WHERE kind = 'need'
    UNION ALL
    SELECT e.user_id::VARCHAR, 'need', e.city, e.district, e.block, '', e.bedrooms, e.price, n, turn
    FROM expanded_demands e JOIN due USING (demand_id)
), wiped AS (
    SELECT n.* REPLACE (NULL::BIGINT AS score, d.turn AS turn)
    FROM needs n JOIN due d ON d.user_id::VARCHAR = n.user_id AND d.city = n.city AND n.turn < d.turn
), tags AS (
    SELECT user_id::VARCHAR AS user_id, turn, tag, tag_value, if(tag IN ('city', 'district'), 0, 20) AS score
    FROM (
        SELECT user_id, turn, 'city' AS tag, city AS tag_value FROM due
        UNION SELECT user_id, turn, 'district', unnest(string_split(districts, ';')) FROM due
        UNION SELECT user_id, turn, 'bedrooms', unnest(string_split(bedrooms, ';')) FROM due
        UNION SELECT user_id, turn, 'price', price FROM due
        UNION SELECT due.user_id, turn, 'block', block FROM expanded_demands JOIN due USING (demand_id)
    )
    UNION ALL
    SELECT user_id, turn, tag, tag_value, NULL
    FROM wiped UNPIVOT (tag_value FOR tag IN (city, district, block, community, bedrooms, price))
), entries AS (
    SELECT user_id, 'tag' AS kind,
           if(tag = 'city', tag_value, '') AS city, if(tag = 'district', tag_value, '') AS district,
           if(tag = 'block', tag_value, '') AS block, if(tag = 'community', tag_value, '') AS community,
           if(tag = 'bedrooms', tag_value, '') AS bedrooms, if(tag = 'price', tag_value, '') AS price,
           score, turn
    FROM tags WHERE tag_value NOT IN ('', '0')
    UNION ALL SELECT *, 0 FROM stored_profile WHERE kind = 'tag'
    UNION ALL SELECT * FROM needs
    UNION ALL SELECT * FROM wiped
)
SELECT user_id, kind, city, district, block, community, bedrooms, price, coalesce(sum(score), 0)::BIGINT AS score
FROM (
    SELECT * FROM entries
    QUALIFY turn >= max(if(score IS NULL, turn, 0))
        OVER (PARTITION BY user_id, kind, city, district, block, community, bedrooms, price)
)
GROUP BY ALL
