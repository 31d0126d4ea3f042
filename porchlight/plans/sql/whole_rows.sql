-- Each row with all its cells.
-- uses: merged_writes
SELECT row_key, list({'name': name, 'content': content} ORDER BY name, content) AS cells
FROM (
    SELECT row_key, col_family || ':' || qualifier AS name, cell_value AS content FROM merged_writes
    UNION ALL
    SELECT DISTINCT row_key, 'rowKey', row_key FROM merged_writes
)
GROUP BY row_key
