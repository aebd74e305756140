-- Lines whose raw plot code is null or does not end in a digit.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, plot_code FROM lines
WHERE plot_code IS NULL OR NOT regexp_matches(plot_code, '[0-9]$') OR plot_code LIKE '%' || chr(10)
