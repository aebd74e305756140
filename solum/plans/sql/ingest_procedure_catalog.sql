-- Accepted input units of each catalog (property, procedure) with their factors.
WITH cat AS (SELECT catalog_line, trim(property_phys_chem_id, ' ' || chr(9) || chr(13) || chr(10)) AS prop, trim(procedure_phys_chem_id, ' ' || chr(9) || chr(13) || chr(10)) AS proc,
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
            FROM lists, range(1, len(ul) + 1) t(i))
SELECT prop AS property_phys_chem_id, proc AS procedure_phys_chem_id, unit_position, unit_of_measure_id, reference_unit, conversion_factor
FROM factors
