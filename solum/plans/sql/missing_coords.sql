-- Lines with missing, non-numeric or out-of-range coordinates.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS x, (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS y FROM lines)
SELECT upload_id, line_no, texid, lon, lat, top, bottom,
       concat_ws(';', CASE WHEN x IS NULL THEN 'missing_lon' END, CASE WHEN y IS NULL THEN 'missing_lat' END,
                 CASE WHEN abs(x) > 180 THEN 'lon_out_of_range' END, CASE WHEN abs(y) > 90 THEN 'lat_out_of_range' END) AS coord_issue
FROM p WHERE x IS NULL OR y IS NULL OR abs(x) > 180 OR abs(y) > 90
