-- Third page of 50 monitoring-site rows with organic carbon, by specimen then project.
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
specimens_ AS (
  SELECT trim(d.texid, ' ' || chr(9) || chr(13) || chr(10)) AS specimen_code, d.profile_code, d.order_element,
         CASE WHEN trim(u.organization, ' ') <> '' THEN trim(u.organization, ' ') END AS organization, d.upload_id, d.line_no
  FROM derived d LEFT JOIN survey_uploads u USING (upload_id)
  WHERE coalesce(trim(d.texid, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (d.profile_code, d.order_element) IN (SELECT profile_code, order_element FROM elements_)
  QUALIFY row_number() OVER (PARTITION BY trim(d.texid, ' ' || chr(9) || chr(13) || chr(10)) ORDER BY d.upload_received_at, d.upload_id, d.line_no) = 1),
validated AS (
  SELECT c.upload_id, c.line_no, c.soil_property, trim(c.texid, ' ' || chr(9) || chr(13) || chr(10)) AS specimen_code, o.observation_phys_chem_id, c.value,
         CASE WHEN c.value < o.value_min OR c.value > o.value_max THEN 'out_of_bounds' ELSE 'valid' END AS status,
         CASE c.soil_property WHEN 'ph_h2o' THEN 1 WHEN 'ph_kcl' THEN 2 WHEN 'soc' THEN 3 WHEN 'clay' THEN 4 WHEN 'silt' THEN 5 WHEN 'sand' THEN 6 WHEN 'bd' THEN 7 WHEN 'cec' THEN 8 WHEN 'ec' THEN 9 WHEN 'n_tot' THEN 10 WHEN 'p_olsen' THEN 11 WHEN 'k_ext' THEN 12 ELSE 13 END AS colpos
  FROM conv c JOIN observation_phys_chem o ON o.property_phys_chem_id = c.property_phys_chem_id AND o.procedure_phys_chem_id = c.procedure_phys_chem_id
  WHERE c.value IS NOT NULL),
results_ AS (
  SELECT v.specimen_code, v.observation_phys_chem_id, v.value, v.upload_id, v.line_no
  FROM validated v LEFT JOIN survey_uploads u USING (upload_id)
  WHERE v.status = 'valid' AND v.specimen_code IN (SELECT specimen_code FROM specimens_)
  QUALIFY row_number() OVER (PARTITION BY v.specimen_code, v.observation_phys_chem_id ORDER BY u.received_at, v.upload_id, v.line_no, v.colpos) = 1),
plots_full AS (SELECT * FROM plot_lines QUALIFY row_number() OVER (PARTITION BY plot_code ORDER BY upload_received_at, upload_id, line_no) = 1),
profiles_full AS (SELECT * FROM plot_lines WHERE profile_code IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY profile_code ORDER BY upload_received_at, upload_id, line_no) = 1),
project_sites AS (SELECT DISTINCT site_code, project_name FROM plot_lines),
places AS (
  SELECT s.specimen_code, s.profile_code, s.order_element, e.upper_depth, e.lower_depth, e.element_type,
         pf.plot_code, pl.site_code, pl.longitude, pl.latitude, ps.project_name
  FROM specimens_ s JOIN elements_ e USING (profile_code, order_element)
  JOIN profiles_full pf ON pf.profile_code = s.profile_code
  JOIN plots_full pl ON pl.plot_code = pf.plot_code
  JOIN project_sites ps ON ps.site_code = pl.site_code),
meas AS (
  SELECT p.project_name, p.site_code, r.specimen_code, r.observation_phys_chem_id, o.property_phys_chem_id, r.value,
         p.profile_code, p.longitude, p.latitude, p.upper_depth
  FROM results_ r JOIN places p USING (specimen_code) JOIN observation_phys_chem o USING (observation_phys_chem_id)),
locs AS (SELECT DISTINCT project_name, site_code, specimen_code, profile_code, order_element, upper_depth, lower_depth, element_type, longitude, latitude
         FROM places WHERE specimen_code IN (SELECT specimen_code FROM results_)),
wide AS (SELECT project_name, site_code, specimen_code, avg(value) FILTER (WHERE property_phys_chem_id = 'acidity') AS acidity, avg(value) FILTER (WHERE property_phys_chem_id = 'bulk_density') AS bulk_density, avg(value) FILTER (WHERE property_phys_chem_id = 'cation_exchange_capacity') AS cation_exchange_capacity, avg(value) FILTER (WHERE property_phys_chem_id = 'clay_fraction') AS clay_fraction, avg(value) FILTER (WHERE property_phys_chem_id = 'conductivity') AS conductivity, avg(value) FILTER (WHERE property_phys_chem_id = 'organic_carbon') AS organic_carbon, avg(value) FILTER (WHERE property_phys_chem_id = 'phosphorus_extractable') AS phosphorus_extractable, avg(value) FILTER (WHERE property_phys_chem_id = 'potassium_exchangeable') AS potassium_exchangeable, avg(value) FILTER (WHERE property_phys_chem_id = 'sand_fraction') AS sand_fraction, avg(value) FILTER (WHERE property_phys_chem_id = 'silt_fraction') AS silt_fraction, avg(value) FILTER (WHERE property_phys_chem_id = 'total_nitrogen') AS total_nitrogen FROM meas GROUP BY ALL),
attrs AS (SELECT DISTINCT l.project_name, l.site_code, l.specimen_code, l.profile_code, l.order_element,
                 round(l.upper_depth * 1000) / 1000 AS upper_depth, round(l.lower_depth * 1000) / 1000 AS lower_depth, l.element_type,
                 round(l.longitude * 1000) / 1000 AS longitude, round(l.latitude * 1000) / 1000 AS latitude,
                 round(w.acidity * 1000) / 1000 AS acidity, round(w.bulk_density * 1000) / 1000 AS bulk_density, round(w.cation_exchange_capacity * 1000) / 1000 AS cation_exchange_capacity, round(w.clay_fraction * 1000) / 1000 AS clay_fraction, round(w.conductivity * 1000) / 1000 AS conductivity, round(w.organic_carbon * 1000) / 1000 AS organic_carbon, round(w.phosphorus_extractable * 1000) / 1000 AS phosphorus_extractable, round(w.potassium_exchangeable * 1000) / 1000 AS potassium_exchangeable, round(w.sand_fraction * 1000) / 1000 AS sand_fraction, round(w.silt_fraction * 1000) / 1000 AS silt_fraction, round(w.total_nitrogen * 1000) / 1000 AS total_nitrogen
          FROM locs l LEFT JOIN wide w USING (project_name, site_code, specimen_code)),
ordered AS (SELECT *, row_number() OVER (ORDER BY specimen_code, project_name) AS rn FROM attrs
            WHERE site_code = 'NSM-000001' AND organic_carbon IS NOT NULL)
SELECT rn - 100 AS page_position, project_name, site_code, specimen_code, upper_depth, lower_depth, organic_carbon
FROM ordered WHERE rn > 100 AND rn <= 150
