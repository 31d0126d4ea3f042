-- The hundred closest vectors of every usable vector.
-- uses: usable_vectors
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, other_id))::INT AS rank,
       other_id, cosine
FROM (
    SELECT a.vec_id AS item_id, b.vec_id AS other_id, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS cosine
    FROM usable_vectors a JOIN usable_vectors b ON len(a.v) = len(b.v)
)
QUALIFY rank <= 100
