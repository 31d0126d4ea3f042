-- How often each line occurs on each day.
SELECT log_day, line, count(*) AS n FROM access_log GROUP BY ALL
