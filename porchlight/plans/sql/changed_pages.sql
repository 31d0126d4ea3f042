-- The changed listings in pages of 1000.
-- uses: changed_listings
SELECT inventory_id, is_marketing, n // 1000 AS page, (n % 1000)::INT AS place, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY is_marketing ORDER BY inventory_id) - 1 AS n FROM changed_listings)
