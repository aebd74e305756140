-- Every parsed lab value in its reference unit.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
cat AS (SELECT catalog_line, trim(property_phys_chem_id, ' ' || chr(9) || chr(13) || chr(10)) AS prop, trim(procedure_phys_chem_id, ' ' || chr(9) || chr(13) || chr(10)) AS proc,
                trim(unit_of_measure_id, ' ' || chr(9) || chr(13) || chr(10)) AS unit, coalesce(common_input_units, unit_of_measure_id) AS units,
                coalesce(conversion_factors, '1') AS factors, value_min, value_max FROM procedure_catalog),
first_pair AS (SELECT * FROM cat QUALIFY row_number() OVER (PARTITION BY prop, proc ORDER BY catalog_line) = 1),
first_prop AS (SELECT * FROM cat QUALIFY row_number() OVER (PARTITION BY prop ORDER BY catalog_line) = 1),
split AS (SELECT prop, proc, unit,
                 list_transform(string_split(units, ';'), lambda e: trim(e, ' ' || chr(9) || chr(13) || chr(10))) AS u0,
                 list_transform(string_split(factors, ';'), lambda e: trim(e, ' ' || chr(9) || chr(13) || chr(10))) AS f0 FROM first_pair),
lists AS (SELECT prop, proc, unit,
                 CASE WHEN len(u0) > 0 AND u0[len(u0)] = '' THEN u0[1:len(u0)-1] ELSE u0 END AS ul,
                 CASE WHEN len(f0) > 0 AND f0[len(f0)] = '' THEN f0[1:len(f0)-1] ELSE f0 END AS fl FROM split),
factors AS (SELECT prop, proc, unit AS reference_unit, CAST(i AS BIGINT) AS unit_position, ul[i] AS unit_of_measure_id,
                   CASE WHEN regexp_full_match(fl[i], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(fl[i] AS DOUBLE) END AS conversion_factor
            FROM lists, range(1, len(ul) + 1) t(i)),
mapping AS (SELECT * FROM property_mapping WHERE upload_id IS NOT NULL AND source_column IS NOT NULL
            AND property_phys_chem_id IS NOT NULL AND procedure_phys_chem_id IS NOT NULL AND unit_of_measure_id IS NOT NULL),
pos_factor AS (SELECT prop, proc, unit_of_measure_id, arg_min(conversion_factor, unit_position) AS pf FROM factors GROUP BY ALL),
resolved AS (
  SELECT m.*, fp.unit AS reference_unit,
         CASE WHEN m.unit_of_measure_id = fp.unit THEN 1.0 WHEN pf.pf IS NOT NULL THEN pf.pf ELSE 1.0 END AS factor,
         coalesce(m.unit_of_measure_id = fp.unit, false) OR pf.pf IS NOT NULL AS factor_found,
         CASE WHEN fp.prop IS NOT NULL THEN (CASE WHEN regexp_full_match(replace(trim(fp.value_min, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(fp.value_min, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(replace(trim(pp.value_min, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(pp.value_min, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) END AS value_min,
         CASE WHEN fp.prop IS NOT NULL THEN (CASE WHEN regexp_full_match(replace(trim(fp.value_max, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(fp.value_max, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(replace(trim(pp.value_max, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(pp.value_max, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) END AS value_max
  FROM mapping m
  LEFT JOIN first_pair fp ON fp.prop = m.property_phys_chem_id AND fp.proc = m.procedure_phys_chem_id
  LEFT JOIN pos_factor pf ON pf.prop = m.property_phys_chem_id AND pf.proc = m.procedure_phys_chem_id AND pf.unit_of_measure_id = m.unit_of_measure_id
  LEFT JOIN first_prop pp ON pp.prop = m.property_phys_chem_id),
cells AS (UNPIVOT (SELECT upload_id, line_no, texid, lon, lat, top, bottom, ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext FROM lines) ON ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext INTO NAME soil_property VALUE raw_value),
conv AS (SELECT c.*, r.property_phys_chem_id, r.procedure_phys_chem_id, r.unit_of_measure_id, r.reference_unit, r.factor,
                r.value_min, r.value_max, (CASE WHEN regexp_full_match(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS value_original, (CASE WHEN regexp_full_match(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) * r.factor AS value
         FROM cells c JOIN resolved r ON r.upload_id = c.upload_id AND r.source_column = c.soil_property)
SELECT upload_id, line_no, soil_property, property_phys_chem_id, procedure_phys_chem_id, reference_unit, value
FROM conv WHERE value IS NOT NULL
