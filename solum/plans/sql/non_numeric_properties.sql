-- Non-blank, non-numeric cells of mapped lab columns.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
cells AS (UNPIVOT (SELECT upload_id, line_no, texid, lon, lat, top, bottom, ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext FROM lines) ON ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext INTO NAME soil_property VALUE raw_value)
SELECT c.upload_id, c.line_no, c.texid, c.lon, c.lat, c.soil_property, c.raw_value AS value
FROM cells c
WHERE (coalesce(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL)
  AND EXISTS (SELECT 1 FROM property_mapping m WHERE m.upload_id = c.upload_id AND m.source_column = c.soil_property)
