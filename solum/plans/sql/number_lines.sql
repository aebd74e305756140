-- Dense input position of every distinct line in upload order.
WITH keys AS (SELECT DISTINCT upload_id, line_no FROM soil_samples)
SELECT k.upload_id, k.line_no, row_number() OVER (ORDER BY u.received_at, k.upload_id, k.line_no) AS row_in_input
FROM keys k LEFT JOIN survey_uploads u USING (upload_id)
