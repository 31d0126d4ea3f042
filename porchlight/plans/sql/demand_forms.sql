-- Saved demands as text, with whether each is the first of its user, and of its user and city.
-- uses: demand_tiers
SELECT demand_id, user_id, city_id, concat(city_id) AS city, concat(district_id) AS districts,
       concat(block_id) AS blocks,
       concat(bedrooms) AS bedrooms, concat(price_tier) AS price, concat(d.lower_price) AS low,
       concat(d.upper_price) AS high, updated_at,
       id = min(id) OVER (PARTITION BY user_id) AS first_of_user,
       city_id IS NOT NULL AND id = min(id) OVER (PARTITION BY user_id, city_id) AS first_in_city
FROM member_demand d JOIN demand_tiers ON demand_id = id
WHERE user_id IS NOT NULL
