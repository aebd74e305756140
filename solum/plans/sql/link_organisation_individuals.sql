-- Person to organisation and unit links; the first upload's role wins.
WITH contacts AS (
  SELECT u.upload_id, u.received_at, CASE WHEN coalesce(trim(u.contact_name, ' '), '') = '' THEN 'unknown' ELSE trim(u.contact_name, ' ') END AS name, CASE WHEN coalesce(trim(u.honorific_title, ' '), '') = '' THEN 'unknown' ELSE trim(u.honorific_title, ' ') END AS honorific_title, CASE WHEN coalesce(trim(u.role, ' '), '') = '' THEN 'unknown' ELSE trim(u.role, ' ') END AS role, CASE WHEN coalesce(trim(u.email, ' '), '') = '' THEN 'unknown' ELSE trim(u.email, ' ') END AS email, CASE WHEN coalesce(trim(u.telephone, ' '), '') = '' THEN 'unknown' ELSE trim(u.telephone, ' ') END AS telephone, CASE WHEN coalesce(trim(u.url, ' '), '') = '' THEN 'unknown' ELSE trim(u.url, ' ') END AS url, CASE WHEN coalesce(trim(u.organization, ' '), '') = '' THEN 'unknown' ELSE trim(u.organization, ' ') END AS organization, CASE WHEN coalesce(trim(u.street_address, ' '), '') = '' THEN 'unknown' ELSE trim(u.street_address, ' ') END AS street_address, CASE WHEN coalesce(trim(u.postal_code, ' '), '') = '' THEN 'unknown' ELSE trim(u.postal_code, ' ') END AS postal_code, CASE WHEN coalesce(trim(u.locality, ' '), '') = '' THEN 'unknown' ELSE trim(u.locality, ' ') END AS locality, CASE WHEN coalesce(trim(u.country, ' '), '') = '' THEN 'unknown' ELSE trim(u.country, ' ') END AS country FROM survey_uploads u
  WHERE u.upload_id IN (SELECT upload_id FROM soil_samples))
SELECT organization AS organisation_name, name, email, organization AS unit_name, role FROM contacts
QUALIFY row_number() OVER (PARTITION BY organization, name, email ORDER BY received_at, upload_id) = 1
