-- The profile after seven nights.
-- uses: stored_profile
SELECT * REPLACE (list_reduce([score] || range(7), lambda s, night: floor(s - s * 0.1::DOUBLE)::BIGINT) AS score)
FROM stored_profile
