-- The well-formed history lines.
SELECT feed, field[1] AS user_id, field[2] AS item_id,
       CASE WHEN regexp_full_match(field[3], '[+-]?[0-9]{1,9}') THEN field[3]::INT END AS cnt
FROM (SELECT feed, string_split(line, chr(9)) AS field FROM history_lines)
WHERE field[1] <> '' AND field[2] <> ''
