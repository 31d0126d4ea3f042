-- One need per block of each demand.
-- uses: demand_places
SELECT *, count(*) AS n
FROM (
    SELECT demand_id, user_id, city, district, block, bedrooms, price
    FROM demand_places WHERE first_in_city AND block <> '0'
    UNION ALL
    SELECT demand_id, user_id, concat(b.city_id), district, b.block_id::VARCHAR, bedrooms, price
    FROM demand_places JOIN (SELECT DISTINCT city_id, district_id, block_id FROM community WHERE block_id <> 0) b
      ON b.district_id::VARCHAR = district
    WHERE first_in_city AND block = '0'
)
GROUP BY ALL
