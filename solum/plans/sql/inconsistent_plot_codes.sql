-- Lines at a position of an upload carrying two or more distinct plot codes.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS xn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lon END AS xr,
                (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS yn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lat END AS yr FROM lines),
bad AS (SELECT upload_id, xn, xr, yn, yr FROM (SELECT DISTINCT upload_id, xn, xr, yn, yr, plot_code FROM p)
        GROUP BY ALL HAVING count(*) > 1)
SELECT p.upload_id, p.line_no, p.texid, p.lon, p.lat, p.plot_code
FROM p SEMI JOIN bad b ON p.upload_id = b.upload_id AND p.xn IS NOT DISTINCT FROM b.xn AND p.xr IS NOT DISTINCT FROM b.xr
  AND p.yn IS NOT DISTINCT FROM b.yn AND p.yr IS NOT DISTINCT FROM b.yr
