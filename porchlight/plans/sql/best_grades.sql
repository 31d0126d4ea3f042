-- The best grade of each listing.
SELECT inventory_id, grade AS inventory_type, place AS inventory_type_id
FROM (
    SELECT inventory_id, coalesce(inventory_type, '0') AS grade,
           CASE inventory_type WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 ELSE 5 END AS place
    FROM inventory_level WHERE inventory_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY place, grade) = 1
