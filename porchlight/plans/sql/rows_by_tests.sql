-- The first 30 rows that pass all, and any, of three tests.
-- uses: whole_rows
SELECT pass_mode, row_key, cells
FROM (
    SELECT row_key, unnest(['all', 'any']) AS pass_mode,
           (NOT regexp_matches(row_key, '7$'))::INT
           + count_if(col_family = 'tags' AND qualifier = 'city' AND cell_value = '{"1":"0"}')
           + count_if(col_family = 'modelState' AND qualifier = 'visitItemInventorysRecord'
                      AND cell_value < '{"2024-02-20') AS failures
    FROM merged_writes GROUP BY row_key
) JOIN whole_rows USING (row_key)
WHERE failures < if(pass_mode = 'all', 1, 3)
QUALIFY row_number() OVER (PARTITION BY pass_mode ORDER BY row_key) <= 30
