-- The ten vectors closest to the first usable one.
-- uses: item_cosines
SELECT item_id, (row_number() OVER (ORDER BY round(cosine, 9) DESC, other_id))::INT AS rank, other_id, cosine
FROM item_cosines WHERE cosine IS NOT NULL QUALIFY rank <= 10
