WITH worded AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT part, concat(
      if(len(words) < 200, 'A', ''),
      if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
      if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
      if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
      if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
    doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
    doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
  FROM worded
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter, unnest([1, 2, 3, 4, 5]) AS step
), orders AS (
  SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), walked AS (
  SELECT *, coalesce(list_min([s FOR s IN [1, 2, 3, 4, 5] IF contains(failed, filter_order[s])]), 6) AS leaves_at
  FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders
), counted AS (
  SELECT part, filter_order, step,
    sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
    sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
    sum(if(leaves_at < step AND contains(failed, filter_order[step]), n, 0))::BIGINT AS redundant,
    sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
    sum(if(leaves_at = step AND good, n, 0))::BIGINT AS good_lost,
    sum(if(leaves_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
  FROM walked, letters GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS filter
FROM counted
