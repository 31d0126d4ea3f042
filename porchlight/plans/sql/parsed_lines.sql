-- The fields of every log line that has at least sixteen.
SELECT line_id, field[6] AS log_time, field[7] AS host, coalesce(string_split(field[8], ' ')[2], '') AS uri,
       field[15] AS token, field[16] AS agent
FROM (SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM access_log)
WHERE len(field) >= 16
