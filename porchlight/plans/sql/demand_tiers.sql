-- The tier of each saved demand.
-- uses: tiers
SELECT id AS demand_id, lower_price, upper_price, tier AS price_tier
FROM member_demand LEFT JOIN tiers ON lower_price = low AND upper_price = high
