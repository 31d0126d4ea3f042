-- The seen sets and scored days as canonical JSON cells.
-- uses: stored_sets
SELECT user_id AS row_key, 'dimension' AS col_family, qualifier,
       '{"' || qualifier || '":"' || replace(string_agg(inventory_id, ' ' ORDER BY inventory_id), ' ', mark) || '"}'
           AS cell_value
FROM stored_sets JOIN list_cells USING (source)
GROUP BY user_id, qualifier, mark
UNION ALL
SELECT user_id, col_family, qualifier, '{' || string_agg('"' || name || '":{"status":"1"}', ',' ORDER BY name) || '}'
FROM (SELECT DISTINCT user_id, col_family, qualifier, name FROM cell_members)
WHERE col_family = 'modelState' AND qualifier IN ('visitItemInventorysRecord', 'linkInventorysRecord')
  AND try_cast(name AS DATE)::VARCHAR = name
GROUP BY user_id, col_family, qualifier
