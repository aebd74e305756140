-- Distinct lines per upload, their arrival span and how many came over a day late.
WITH keys AS (SELECT DISTINCT upload_id, line_no, received_at FROM soil_samples)
SELECT k.upload_id, count(*) AS n_lines, min(k.received_at) AS first_received_at, max(k.received_at) AS last_received_at,
       count(*) FILTER (WHERE k.received_at > u.received_at + INTERVAL 24 HOURS) AS late_lines
FROM keys k LEFT JOIN survey_uploads u USING (upload_id) GROUP BY k.upload_id
