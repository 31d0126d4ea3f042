-- The log from a saved position on, each line with its place in its file.
SELECT line_id, log_day, row_number() OVER (PARTITION BY log_day ORDER BY line_id) AS line_no, line
FROM access_log
QUALIFY log_day > DATE '2024-02-27' OR (log_day = DATE '2024-02-27' AND line_no >= 21)
