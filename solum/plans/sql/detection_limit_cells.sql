-- Cells reported below a detection limit per upload and mapped column.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
cells AS (UNPIVOT (SELECT upload_id, line_no, texid, lon, lat, top, bottom, ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext FROM lines) ON ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext INTO NAME soil_property VALUE raw_value)
SELECT upload_id, soil_property,
       count(*) FILTER (WHERE starts_with(trim(raw_value, ' '), '<')) AS n_cells,
       count(*) FILTER (WHERE coalesce(trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> '', false)) AS n_nonblank
FROM cells c
WHERE EXISTS (SELECT 1 FROM property_mapping m WHERE m.upload_id = c.upload_id AND m.source_column = c.soil_property)
GROUP BY ALL HAVING count(*) FILTER (WHERE starts_with(trim(raw_value, ' '), '<')) > 0
