-- The latest write to each cell.
SELECT * FROM profile_cells
QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY written_at DESC) = 1
