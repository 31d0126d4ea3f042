-- Each user's scored demands as one canonical JSON cell, after the new and changed ones are recorded.
-- uses: changed_demands, cell_members
WITH stored AS (
    SELECT user_id, name AS city, 1 AS age,
           [coalesce(json_extract_string(member, field), '') FOR field IN
               ['userId', 'cityId', 'districtId', 'blockId', 'bedrooms', 'lowerPrice', 'upperPrice', 'updated_at']] AS f
    FROM cell_members WHERE col_family = 'dimension' AND qualifier = 'memberDemand' AND json_type(member) = 'OBJECT'
), due AS (
    SELECT demand_id FROM changed_demands
    UNION
    SELECT demand_id FROM demand_forms d ANTI JOIN stored s ON s.user_id = d.user_id::VARCHAR AND s.city = d.city
    WHERE first_in_city
), entries AS (
    SELECT * FROM stored
    UNION ALL
    SELECT user_id::VARCHAR, city_id::VARCHAR, 0,
           [concat(user_id), concat(city_id), concat(district_id), concat(block_id), concat(bedrooms),
            concat(lower_price), concat(upper_price), regexp_replace(concat(updated_at), '(:\d\d)$', '\1.0')]
    FROM member_demand SEMI JOIN due ON demand_id = id
), latest AS (
    SELECT user_id, city, arg_min(f, age) AS f FROM entries GROUP BY ALL
)
SELECT user_id AS row_key, 'dimension' AS col_family, 'memberDemand' AS qualifier,
       '{' || string_agg(to_json(city) || ':' || json_object(
           'userId', f[1], 'cityId', f[2], 'districtId', f[3], 'blockId', f[4], 'bedrooms', f[5],
           'lowerPrice', f[6], 'upperPrice', f[7], 'updated_at', f[8]), ',' ORDER BY city) || '}' AS cell_value
FROM latest GROUP BY user_id
