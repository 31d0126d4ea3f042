-- The members of those objects.
-- uses: cell_objects
SELECT user_id, col_family, qualifier, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS member
FROM cell_objects
