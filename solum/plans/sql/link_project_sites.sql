-- Distinct (site, project) pairs of plot lines.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
plot_lines AS (
  SELECT l.upload_id, l.line_no, u.received_at AS upload_received_at, u.plot_type,
         trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) AS plot_code, trim(l.site_code, ' ' || chr(9) || chr(13) || chr(10)) AS site_code, trim(l.project_name, ' ' || chr(9) || chr(13) || chr(10)) AS project_name,
         CASE WHEN coalesce(trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) THEN trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) END AS profile_code,
         (CASE WHEN regexp_full_match(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS longitude, (CASE WHEN regexp_full_match(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS latitude, l.sampling_date
  FROM lines l LEFT JOIN survey_uploads u USING (upload_id)
  WHERE abs((CASE WHEN regexp_full_match(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 180 AND abs((CASE WHEN regexp_full_match(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 90
    AND coalesce(trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND coalesce(trim(l.site_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND coalesce(trim(l.project_name, ' ' || chr(9) || chr(13) || chr(10)) <> '', false))
SELECT DISTINCT site_code, project_name FROM plot_lines
