-- Each upload's trimmed contact copied onto every plot.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS xn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lon END AS xr, (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS yn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lat END AS yr FROM lines),
plots AS (SELECT upload_id, xn, xr, yn, yr, project_name, site_code, profile_code, plot_code,
                 count(*) AS n_layers, min(line_no) AS first_line_no, arg_min_null(sampling_date, line_no) AS first_date
          FROM p GROUP BY ALL),
derived AS (SELECT pl.*, row_number() OVER (PARTITION BY pl.upload_id ORDER BY first_line_no) AS plot_index, u.plot_type
            FROM plots pl LEFT JOIN survey_uploads u USING (upload_id))
SELECT d.upload_id, d.plot_index, d.plot_code, CASE WHEN coalesce(trim(u.contact_name, ' '), '') = '' THEN 'unknown' ELSE trim(u.contact_name, ' ') END AS name, CASE WHEN coalesce(trim(u.honorific_title, ' '), '') = '' THEN 'unknown' ELSE trim(u.honorific_title, ' ') END AS honorific_title, CASE WHEN coalesce(trim(u.role, ' '), '') = '' THEN 'unknown' ELSE trim(u.role, ' ') END AS role, CASE WHEN coalesce(trim(u.email, ' '), '') = '' THEN 'unknown' ELSE trim(u.email, ' ') END AS email, CASE WHEN coalesce(trim(u.telephone, ' '), '') = '' THEN 'unknown' ELSE trim(u.telephone, ' ') END AS telephone, CASE WHEN coalesce(trim(u.url, ' '), '') = '' THEN 'unknown' ELSE trim(u.url, ' ') END AS url, CASE WHEN coalesce(trim(u.organization, ' '), '') = '' THEN 'unknown' ELSE trim(u.organization, ' ') END AS organization, CASE WHEN coalesce(trim(u.street_address, ' '), '') = '' THEN 'unknown' ELSE trim(u.street_address, ' ') END AS street_address, CASE WHEN coalesce(trim(u.postal_code, ' '), '') = '' THEN 'unknown' ELSE trim(u.postal_code, ' ') END AS postal_code, CASE WHEN coalesce(trim(u.locality, ' '), '') = '' THEN 'unknown' ELSE trim(u.locality, ' ') END AS locality, CASE WHEN coalesce(trim(u.country, ' '), '') = '' THEN 'unknown' ELSE trim(u.country, ' ') END AS country
FROM derived d LEFT JOIN survey_uploads u USING (upload_id)
