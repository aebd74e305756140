-- Plots of each upload with layer count, first line and plot date.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples),
p AS (SELECT *, (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS xn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lon, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lon END AS xr, (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) AS yn, CASE WHEN (CASE WHEN regexp_full_match(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(lat, ' ' || chr(9) || chr(13) || chr(10)), ',', '.') AS DOUBLE) END) IS NULL THEN lat END AS yr FROM lines),
plots AS (SELECT upload_id, xn, xr, yn, yr, project_name, site_code, profile_code, plot_code,
                 count(*) AS n_layers, min(line_no) AS first_line_no, arg_min_null(sampling_date, line_no) AS first_date
          FROM p GROUP BY ALL),
derived AS (SELECT pl.*, row_number() OVER (PARTITION BY pl.upload_id ORDER BY first_line_no) AS plot_index, u.plot_type
            FROM plots pl LEFT JOIN survey_uploads u USING (upload_id))
SELECT upload_id, plot_index, first_line_no, n_layers, project_name, site_code, profile_code, plot_code,
       xn AS longitude, yn AS latitude, (CASE WHEN regexp_full_match(trim(first_date, ' '), '[0-9]{4}') THEN make_date(CAST(trim(first_date, ' ') AS INTEGER), 1, 1) WHEN regexp_full_match(trim(first_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(first_date, ' '), '%Y-%m-%d') AS DATE) END) AS plot_date, plot_type
FROM derived
