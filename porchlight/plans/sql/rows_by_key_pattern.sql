-- The first 500 rows whose key matches.
-- uses: whole_rows
SELECT * FROM whole_rows WHERE regexp_matches(row_key, '9[0-6]') ORDER BY row_key LIMIT 500
