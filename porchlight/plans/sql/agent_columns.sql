-- Five keys of the agent header.
-- uses: parsed_lines
SELECT line_id, found[1] AS city_id, found[2] AS located_city_id, found[3] AS app, found[4] AS app_version,
       found[5] AS platform
FROM (
    SELECT line_id, [
        coalesce(nullif(regexp_extract(agent, ';ccid=([^;]+)', 1), ''), regexp_extract(agent, 'ccid=([^;]+)', 1)),
        coalesce(nullif(regexp_extract(agent, ';gcid=([^;]+)', 1), ''), regexp_extract(agent, 'gcid=([^;]+)', 1)),
        coalesce(nullif(regexp_extract(agent, ';app=([^;]+)', 1), ''), regexp_extract(agent, 'app=([^;]+)', 1)),
        coalesce(nullif(regexp_extract(agent, ';av=([^;]+)', 1), ''), regexp_extract(agent, 'av=([^;]+)', 1)),
        coalesce(nullif(regexp_extract(agent, ';p=([^;]+)', 1), ''), regexp_extract(agent, 'p=([^;]+)', 1))
    ] AS found
    FROM parsed_lines
)
