-- The demands that are new or changed.
-- uses: demand_forms, cell_members
SELECT demand_id, f.user_id, city_id, updated_at,
       try_cast(regexp_extract(member ->> 'updated_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
           AS stored_updated_at,
       if(name IS NULL, 'new', 'changed') AS reason
FROM demand_forms f LEFT JOIN cell_members m
  ON m.user_id = f.user_id::VARCHAR AND name = city AND col_family = 'dimension' AND qualifier = 'memberDemand'
WHERE first_in_city AND (name IS NULL OR updated_at IS DISTINCT FROM stored_updated_at)
