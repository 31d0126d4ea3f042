-- Tag scores and need counts as rows.
-- uses: cell_members
SELECT user_id, kind, city, district, block, community, bedrooms, price,
       sum(CASE WHEN regexp_full_match(score, '[0-9]{1,15}') THEN score::BIGINT ELSE 0 END)::BIGINT AS score
FROM (
    SELECT user_id, 'tag' AS kind,
           if(qualifier = 'city', name, '') AS city, if(qualifier = 'district', name, '') AS district,
           if(qualifier = 'block', name, '') AS block, if(qualifier = 'community', name, '') AS community,
           if(qualifier = 'bedrooms', name, '') AS bedrooms, if(qualifier = 'price', name, '') AS price,
           member ->> '$' AS score
    FROM cell_members
    WHERE col_family = 'tags' AND qualifier IN ('city', 'district', 'block', 'community', 'bedrooms', 'price')
      AND name NOT IN ('', '0')
    UNION ALL
    SELECT user_id, 'need', concat(member ->> 'city'), concat(member ->> 'district'), concat(member ->> 'block'),
           concat(member ->> 'community'), concat(member ->> 'bedrooms'), concat(member ->> 'price'), member ->> 'cnt'
    FROM cell_members WHERE col_family = 'needs' AND qualifier = 'actionNeeds' AND json_type(member) = 'OBJECT'
)
GROUP BY ALL
