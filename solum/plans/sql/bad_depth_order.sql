-- Lines whose parsed bottom is not below the parsed top.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom FROM lines
WHERE (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) <= (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)
