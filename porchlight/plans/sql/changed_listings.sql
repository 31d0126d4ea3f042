-- The listings changed since the mark.
-- uses: all_listings
SELECT *, TIMESTAMP '2024-03-11' AS next_mark FROM all_listings
WHERE updated_at > TIMESTAMP '2024-03-01' AND created_at IS NOT NULL
