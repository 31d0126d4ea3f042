-- The current cells that hold a complete JSON object.
-- uses: merged_writes
SELECT * FROM (
    SELECT row_key AS user_id, col_family, qualifier, CASE WHEN json_valid(cell_value) THEN cell_value::JSON END AS doc
    FROM merged_writes
)
WHERE json_type(doc) = 'OBJECT'
