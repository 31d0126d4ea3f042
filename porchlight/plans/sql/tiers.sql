-- The nine price tiers, with their ends under the profile rule and the index rule.
SELECT tier, low::BIGINT AS low, coalesce(lead(low) OVER (ORDER BY tier), 1000000000)::BIGINT AS high,
       coalesce(lead(low) OVER (ORDER BY tier), 9999999999) AS index_high
FROM (VALUES (1, 0), (2, 1500000), (3, 2000000), (4, 2500000), (5, 3000000), (6, 4000000), (7, 5000000),
             (8, 7000000), (9, 10000000)) starts(tier, low)
