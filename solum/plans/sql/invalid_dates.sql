-- Lines whose non-blank date is neither a year nor a real ISO date.
WITH lines AS (SELECT DISTINCT * EXCLUDE (field_notes) FROM soil_samples)
SELECT upload_id, line_no, texid, lon, lat, sampling_date AS date_value FROM lines
WHERE trim(sampling_date, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(sampling_date, ' '), '[0-9]{4}') THEN make_date(CAST(trim(sampling_date, ' ') AS INTEGER), 1, 1) WHEN regexp_full_match(trim(sampling_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(sampling_date, ' '), '%Y-%m-%d') AS DATE) END) IS NULL
