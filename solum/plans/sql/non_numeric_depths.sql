-- Lines whose non-blank top or bottom depth is not a number.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom,
       concat_ws('; ', CASE WHEN (coalesce(trim(top, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'top_not_numeric' END,
                       CASE WHEN (coalesce(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'bottom_not_numeric' END) AS depth_type_issue
FROM lines WHERE (coalesce(trim(top, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) OR (coalesce(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL)
