-- Distinct lines with parsed depths and the first failing depth rule.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
d AS (SELECT upload_id, line_no, texid, (CASE WHEN regexp_full_match(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(top, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS upper_depth, (CASE WHEN regexp_full_match(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(bottom, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS lower_depth FROM lines)
SELECT *, CASE WHEN upper_depth IS NULL OR lower_depth IS NULL THEN 'missing_depth'
               WHEN upper_depth < 0 THEN 'negative_upper'
               WHEN upper_depth >= lower_depth THEN 'upper_not_below_lower'
               WHEN lower_depth > 500 THEN 'too_deep' END AS reason
FROM d
