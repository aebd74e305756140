-- Stored plots linked to the contact person of every upload naming them.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
plot_lines AS (
  SELECT l.upload_id, l.line_no, u.received_at AS upload_received_at, u.plot_type,
         trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) AS plot_code, trim(l.site_code, ' ' || chr(9) || chr(13) || chr(10)) AS site_code, trim(l.project_name, ' ' || chr(9) || chr(13) || chr(10)) AS project_name,
         CASE WHEN coalesce(trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) THEN trim(l.profile_code, ' ' || chr(9) || chr(13) || chr(10)) END AS profile_code,
         (CASE WHEN regexp_full_match(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS longitude, (CASE WHEN regexp_full_match(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS latitude, l.sampling_date
  FROM lines l LEFT JOIN survey_uploads u USING (upload_id)
  WHERE abs((CASE WHEN regexp_full_match(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 180 AND abs((CASE WHEN regexp_full_match(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(l.lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END)) <= 90
    AND coalesce(trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND coalesce(trim(l.site_code, ' ' || chr(9) || chr(13) || chr(10)) <> '', false) AND coalesce(trim(l.project_name, ' ' || chr(9) || chr(13) || chr(10)) <> '', false)),
contacts AS (
  SELECT u.upload_id, u.received_at, CASE WHEN coalesce(trim(u.contact_name, ' '), '') = '' THEN 'unknown' ELSE trim(u.contact_name, ' ') END AS name, CASE WHEN coalesce(trim(u.honorific_title, ' '), '') = '' THEN 'unknown' ELSE trim(u.honorific_title, ' ') END AS honorific_title, CASE WHEN coalesce(trim(u.role, ' '), '') = '' THEN 'unknown' ELSE trim(u.role, ' ') END AS role, CASE WHEN coalesce(trim(u.email, ' '), '') = '' THEN 'unknown' ELSE trim(u.email, ' ') END AS email, CASE WHEN coalesce(trim(u.telephone, ' '), '') = '' THEN 'unknown' ELSE trim(u.telephone, ' ') END AS telephone, CASE WHEN coalesce(trim(u.url, ' '), '') = '' THEN 'unknown' ELSE trim(u.url, ' ') END AS url, CASE WHEN coalesce(trim(u.organization, ' '), '') = '' THEN 'unknown' ELSE trim(u.organization, ' ') END AS organization, CASE WHEN coalesce(trim(u.street_address, ' '), '') = '' THEN 'unknown' ELSE trim(u.street_address, ' ') END AS street_address, CASE WHEN coalesce(trim(u.postal_code, ' '), '') = '' THEN 'unknown' ELSE trim(u.postal_code, ' ') END AS postal_code, CASE WHEN coalesce(trim(u.locality, ' '), '') = '' THEN 'unknown' ELSE trim(u.locality, ' ') END AS locality, CASE WHEN coalesce(trim(u.country, ' '), '') = '' THEN 'unknown' ELSE trim(u.country, ' ') END AS country FROM survey_uploads u
  WHERE u.upload_id IN (SELECT upload_id FROM soil_samples)),
plots_ AS (SELECT DISTINCT plot_code FROM plot_lines)
SELECT DISTINCT trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) AS plot_code, c.name, c.email
FROM lines l JOIN contacts c USING (upload_id)
WHERE trim(l.plot_code, ' ' || chr(9) || chr(13) || chr(10)) IN (SELECT plot_code FROM plots_)
