-- Per upload the checks that flag it, rows flagged and whether it is clean.
WITH report AS (
WITH counts AS (
SELECT upload_id, 'non_numeric_coords_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom,
       concat_ws('; ', CASE WHEN (coalesce(trim(lon, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'lon_not_numeric' END,
                       CASE WHEN (coalesce(trim(lat, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'lat_not_numeric' END) AS coord_type_issue
FROM lines WHERE (coalesce(trim(lon, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) OR (coalesce(trim(lat, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'non_numeric_depth_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom,
       concat_ws('; ', CASE WHEN (coalesce(trim(top, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'top_not_numeric' END,
                       CASE WHEN (coalesce(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) THEN 'bottom_not_numeric' END) AS depth_type_issue
FROM lines WHERE (coalesce(trim(top, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL) OR (coalesce(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'non_numeric_props_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
cells AS (UNPIVOT (SELECT upload_id, line_no, texid, lon, lat, top, bottom, ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext FROM lines) ON ph_h2o, ph_kcl, soc, clay, silt, sand, bd, cec, ec, n_tot, p_olsen, k_ext INTO NAME soil_property VALUE raw_value)
SELECT c.upload_id, c.line_no, c.texid, c.lon, c.lat, c.soil_property, c.raw_value AS value
FROM cells c
WHERE (coalesce(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND (CASE WHEN regexp_full_match(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL)
  AND EXISTS (SELECT 1 FROM property_mapping m WHERE m.upload_id = c.upload_id AND m.source_column = c.soil_property)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'duplicates_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
ids AS (SELECT *, trim(texid, ' ' || chr(9) || chr(13) || chr(10)) AS tid FROM lines WHERE coalesce(trim(texid, ' ' || chr(9) || chr(13) || chr(10)) <> '', false))
SELECT upload_id, line_no, texid, lon, lat, top, bottom FROM ids
WHERE (upload_id, tid) IN (SELECT upload_id, tid FROM ids GROUP BY ALL HAVING count(*) > 1)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'missing_coords_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS x, (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS y FROM lines)
SELECT upload_id, line_no, texid, lon, lat, top, bottom,
       concat_ws(';', CASE WHEN x IS NULL THEN 'missing_lon' END, CASE WHEN y IS NULL THEN 'missing_lat' END,
                 CASE WHEN abs(x) > 180 THEN 'lon_out_of_range' END, CASE WHEN abs(y) > 90 THEN 'lat_out_of_range' END) AS coord_issue
FROM p WHERE x IS NULL OR y IS NULL OR abs(x) > 180 OR abs(y) > 90
) GROUP BY 1
UNION ALL
SELECT upload_id, 'missing_depth_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom FROM lines
WHERE (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL
) GROUP BY 1
UNION ALL
SELECT upload_id, 'bad_depth_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, top, bottom FROM lines
WHERE (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) <= (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'invalid_dates_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, sampling_date AS date_value FROM lines
WHERE trim(sampling_date, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(sampling_date, ' '), '[0-9]{4}') THEN make_date(CAST(trim(sampling_date, ' ') AS INTEGER), 1, 1) WHEN regexp_full_match(trim(sampling_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(sampling_date, ' '), '%Y-%m-%d') AS DATE) END) IS NULL
) GROUP BY 1
UNION ALL
SELECT upload_id, 'invalid_profile_code_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, profile_code FROM lines
WHERE profile_code IS NULL OR NOT regexp_matches(profile_code, '[0-9]$') OR profile_code LIKE '%' || chr(10)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'profile_inconsistent_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS xn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lon END AS xr,
                (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS yn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lat END AS yr FROM lines),
bad AS (SELECT upload_id, xn, xr, yn, yr FROM (SELECT DISTINCT upload_id, xn, xr, yn, yr, profile_code FROM p)
        GROUP BY ALL HAVING count(*) > 1)
SELECT p.upload_id, p.line_no, p.texid, p.lon, p.lat, p.profile_code
FROM p SEMI JOIN bad b ON p.upload_id = b.upload_id AND p.xn IS NOT DISTINCT FROM b.xn AND p.xr IS NOT DISTINCT FROM b.xr
  AND p.yn IS NOT DISTINCT FROM b.yn AND p.yr IS NOT DISTINCT FROM b.yr
) GROUP BY 1
UNION ALL
SELECT upload_id, 'invalid_plot_code_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, plot_code FROM lines
WHERE plot_code IS NULL OR NOT regexp_matches(plot_code, '[0-9]$') OR plot_code LIKE '%' || chr(10)
) GROUP BY 1
UNION ALL
SELECT upload_id, 'plot_inconsistent_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS xn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lon END AS xr,
                (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS yn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lat END AS yr FROM lines),
bad AS (SELECT upload_id, xn, xr, yn, yr FROM (SELECT DISTINCT upload_id, xn, xr, yn, yr, plot_code FROM p)
        GROUP BY ALL HAVING count(*) > 1)
SELECT p.upload_id, p.line_no, p.texid, p.lon, p.lat, p.plot_code
FROM p SEMI JOIN bad b ON p.upload_id = b.upload_id AND p.xn IS NOT DISTINCT FROM b.xn AND p.xr IS NOT DISTINCT FROM b.xr
  AND p.yn IS NOT DISTINCT FROM b.yn AND p.yr IS NOT DISTINCT FROM b.yr
) GROUP BY 1
UNION ALL
SELECT upload_id, 'out_of_range_df' AS check_name, count(*) AS n FROM (WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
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
SELECT upload_id, line_no, texid, lon, lat, top, bottom, soil_property, value_original, value AS value_converted,
       value_min, value_max, property_phys_chem_id, procedure_phys_chem_id, unit_of_measure_id
FROM conv WHERE value IS NOT NULL AND (value < value_min OR value > value_max)
) GROUP BY 1
),
grid AS (SELECT upload_id, c AS check_name FROM (SELECT DISTINCT upload_id FROM soil_samples), (VALUES ('non_numeric_coords_df'), ('non_numeric_depth_df'), ('non_numeric_props_df'), ('duplicates_df'), ('missing_coords_df'), ('missing_depth_df'), ('bad_depth_df'), ('invalid_dates_df'), ('invalid_profile_code_df'), ('profile_inconsistent_df'), ('invalid_plot_code_df'), ('plot_inconsistent_df'), ('out_of_range_df')) t(c))
SELECT g.upload_id, g.check_name AS "check", CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN counts c USING (upload_id, check_name)
)
SELECT upload_id, count(*) FILTER (WHERE n_rows > 0) AS n_failed_checks, CAST(sum(n_rows) AS BIGINT) AS n_flagged_rows,
       sum(n_rows) = 0 AS clean
FROM report GROUP BY upload_id
