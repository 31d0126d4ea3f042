-- The cosine of every vector with the first usable one.
-- uses: usable_vectors
SELECT q.vec_id AS item_id, e.vec_id AS other_id,
       CASE WHEN len(o.v) = len(q.v) THEN list_dot_product(q.v, o.v) / (q.norm * o.norm) END AS cosine
FROM (SELECT * FROM usable_vectors ORDER BY vec_id LIMIT 1) q, embeddings e
LEFT JOIN usable_vectors o ON o.vec_id = e.vec_id
