-- Lines whose raw profile code is null or does not end in a digit.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, profile_code FROM lines
WHERE profile_code IS NULL OR NOT regexp_matches(profile_code, '[0-9]$') OR profile_code LIKE '%' || chr(10)
