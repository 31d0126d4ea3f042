-- The listings that were scored already.
-- uses: cell_members, list_cells
SELECT DISTINCT user_id, source, entry::BIGINT AS inventory_id
FROM (
    SELECT user_id, source, unnest(string_split(member ->> '$', mark)) AS entry
    FROM cell_members JOIN list_cells USING (qualifier)
    WHERE col_family = 'dimension' AND name = qualifier
)
WHERE regexp_full_match(entry, '[0-9]{1,18}')
