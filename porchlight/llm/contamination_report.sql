WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), sizes AS (
  SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
  SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
    unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
  FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
  SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
  FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item
), found AS (
  SELECT id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
  sha256(coalesce(listed, '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
