-- Lines whose trimmed sample id repeats within the upload.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
ids AS (SELECT *, trim(texid, ' ' || chr(9) || chr(13) || chr(10)) AS tid FROM lines WHERE coalesce(trim(texid, ' ' || chr(9) || chr(13) || chr(10)) <> '', false))
SELECT upload_id, line_no, texid, lon, lat, top, bottom FROM ids
WHERE (upload_id, tid) IN (SELECT upload_id, tid FROM ids GROUP BY ALL HAVING count(*) > 1)
