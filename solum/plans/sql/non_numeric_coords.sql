-- Lines whose non-blank longitude or latitude is not a number.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom,
       concat_ws('; ', CASE WHEN (coalesce(trim(lon, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'lon_not_numeric' END,
                       CASE WHEN (coalesce(trim(lat, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'lat_not_numeric' END) AS coord_type_issue
FROM lines WHERE (coalesce(trim(lon, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) OR (coalesce(trim(lat, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL)
