-- The profile after one night.
-- uses: stored_profile
SELECT * REPLACE (floor(score - score * 0.1::DOUBLE)::BIGINT AS score) FROM stored_profile
