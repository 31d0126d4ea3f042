-- The instant and the days of every request.
-- uses: parsed_lines
SELECT line_id, epoch_ms, event_day, event_day - 1 AS previous_day, strftime(event_day, '%Y%m%d') AS file_key,
       event_day < log_day AS is_late
FROM (
    SELECT line_id,
           CASE WHEN regexp_full_match(log_time,
                '\[\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)\]')
                THEN epoch_ms(try_cast(log_time[2:26] AS TIMESTAMPTZ)) END AS epoch_ms,
           make_timestamp((epoch_ms + 8 * 3600000) * 1000)::DATE AS event_day
    FROM parsed_lines
) JOIN access_log USING (line_id)
