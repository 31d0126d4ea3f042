-- The columns that own and marketing listings have in common.
SELECT id AS inventory_id, 0 AS is_marketing, city_id, price, created_at, updated_at FROM inventory
UNION ALL
SELECT id, 1, city_id, price, created_at, updated_at FROM marketing_inventory
