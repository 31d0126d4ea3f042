-- The district and block pairs of each demand.
-- uses: demand_forms
SELECT * EXCLUDE (paired), concat(paired) AS block
FROM (
    SELECT *, unnest(string_split(rtrim(districts, ';'), ';')) AS district,
           unnest(string_split(rtrim(blocks, ';'), ';')) AS paired
    FROM demand_forms
)
WHERE district IS NOT NULL
