-- Valid lines whose depths differ from the stored layer at the same profile and position.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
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
  QUALIFY row_number() OVER (PARTITION BY profile_code, order_element ORDER BY upload_received_at, upload_id, line_no) = 1)
SELECT d.profile_code, d.order_element, d.upload_id, d.line_no, d.upper_depth, d.lower_depth,
       e.upper_depth AS stored_upper_depth, e.lower_depth AS stored_lower_depth,
       e.upload_id AS stored_upload_id, e.line_no AS stored_line_no
FROM derived d JOIN elements_ e ON e.profile_code = d.profile_code AND e.order_element = d.order_element
WHERE d.upper_depth IS NOT NULL AND d.lower_depth IS NOT NULL AND d.upper_depth >= 0 AND d.upper_depth < d.lower_depth
  AND d.lower_depth <= 500
  AND NOT (d.upper_depth IS NOT DISTINCT FROM e.upper_depth AND d.lower_depth IS NOT DISTINCT FROM e.lower_depth)
