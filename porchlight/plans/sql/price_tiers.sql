-- Both tiers of every listing.
-- uses: all_listings, tiers
SELECT inventory_id, is_marketing, price, p.tier AS profile_tier, p.low AS lower_price, p.high AS upper_price,
       if(price = 0, 1, i.tier) AS index_tier
FROM all_listings
LEFT JOIN tiers p ON p.low <= price AND price < p.high
LEFT JOIN tiers i ON i.low < price AND price <= i.index_high
