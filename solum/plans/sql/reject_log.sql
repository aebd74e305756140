-- Every refused depth, coordinate, lab value and layer descriptor.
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
         FROM cells c JOIN resolved r ON r.upload_id = c.upload_id AND r.source_column = c.soil_property),
plot_lines AS (
  SELECT l.upload_id, l.line_no, u.received_at AS upload_received_at, u.plot_type,
         trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) AS plot_code, trim(l.site_code, ' ' || chr(9) || chr(13) || chr(10)) AS site_code, trim(l.project_name, ' ' || chr(9) || chr(13) || chr(10)) AS project_name,
         CASE WHEN coalesce(trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) THEN trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) END AS profile_code,
         (CASE WHEN regexp_full_match(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS longitude, (CASE WHEN regexp_full_match(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS latitude, l.sampling_date
  FROM lines l LEFT JOIN survey_uploads u USING (upload_id)
  WHERE abs((CASE WHEN regexp_full_match(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 180 AND abs((CASE WHEN regexp_full_match(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 90
    AND coalesce(trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND coalesce(trim(l.site_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND coalesce(trim(l.project_name, ' ' || chr(9) || chr(13) || chr(10)) <> '', false)),
plots_ AS (SELECT plot_code FROM (SELECT DISTINCT plot_code FROM plot_lines)),
profiles_ AS (SELECT profile_code FROM (SELECT DISTINCT profile_code FROM plot_lines WHERE profile_code IS NOT NULL)),
derived AS (
  SELECT l.upload_id, l.line_no, u.received_at AS upload_received_at, u.element_type, l.texid, l.profile_code AS raw_profile,
         trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) AS profile_code,
         row_number() OVER (PARTITION BY l.upload_id, l.profile_code ORDER BY l.line_no) AS order_element,
         (CASE WHEN regexp_full_match(replace(trim(l.top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS upper_depth, (CASE WHEN regexp_full_match(replace(trim(l.bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS lower_depth
  FROM lines l LEFT JOIN survey_uploads u USING (upload_id)),
elements_ AS (
  SELECT * FROM derived
  WHERE upper_depth IS NOT NULL AND lower_depth IS NOT NULL AND upper_depth >= 0 AND upper_depth < lower_depth AND lower_depth <= 500
    AND profile_code IN (SELECT profile_code FROM profiles_)
  QUALIFY row_number() OVER (PARTITION BY profile_code, order_element ORDER BY upload_received_at, upload_id, line_no) = 1),
named AS (
  SELECT d.upload_id, d.line_no, d.profile_code, d.order_element, x.descriptor, x.category
  FROM (UNPIVOT (SELECT upload_id, trim(profile_code, ' ' || chr(9) || chr(13) || chr(10)) AS pc, trim(element_code, ' ' || chr(9) || chr(13) || chr(10)) AS ec, BoundaryDistinctness, SoilTexture, ColourMoist, StructureGrade, StructureType, CarbonateContent, RootsAbundance, CementationCompactionDegree, MottlesAbundance, Moisture FROM horizon_descriptions)
        ON BoundaryDistinctness, SoilTexture, ColourMoist, StructureGrade, StructureType, CarbonateContent, RootsAbundance, CementationCompactionDegree, MottlesAbundance, Moisture INTO NAME descriptor VALUE category) x
  JOIN derived d ON d.upload_id = x.upload_id AND d.profile_code = x.pc AND trim(d.texid, ' ' || chr(9) || chr(13) || chr(10)) = x.ec
  WHERE x.category IS NOT NULL
    AND (d.profile_code, d.order_element) IN (SELECT profile_code, order_element FROM elements_)),
depth AS (SELECT upload_id, line_no, (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS u, (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS l FROM lines),
validated AS (
  SELECT c.upload_id, c.line_no, c.soil_property, c.value,
         CASE WHEN c.value < o.value_min OR c.value > o.value_max THEN 'out_of_bounds' ELSE 'valid' END AS status
  FROM conv c JOIN observation_phys_chem o ON o.property_phys_chem_id = c.property_phys_chem_id AND o.procedure_phys_chem_id = c.procedure_phys_chem_id
  WHERE c.value IS NOT NULL)
SELECT 'element' AS stage,
       CASE WHEN u IS NULL OR l IS NULL THEN 'missing_depth' WHEN u < 0 THEN 'negative_upper'
            WHEN u >= l THEN 'upper_not_below_lower' WHEN l > 500 THEN 'too_deep' END AS reason,
       upload_id, line_no, 'depth' AS item, CAST(NULL AS DOUBLE) AS value
FROM depth WHERE u IS NULL OR l IS NULL OR u < 0 OR u >= l OR l > 500
UNION ALL
SELECT 'plot', 'bad_coordinates', upload_id, line_no, 'coordinates', NULL FROM lines
WHERE coalesce(trim(plot_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND NOT coalesce(abs((CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 180 AND abs((CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 90, false)
UNION ALL
SELECT 'result', 'out_of_bounds', upload_id, line_no, soil_property, value FROM validated WHERE status = 'out_of_bounds'
UNION ALL
SELECT DISTINCT 'element_descriptor', 'not_in_vocabulary', upload_id, line_no, descriptor, CAST(NULL AS DOUBLE) FROM named
WHERE (descriptor, category) NOT IN (SELECT property_desc_id, category_desc_id FROM descriptor_vocabulary WHERE descriptor_level = 'element')
