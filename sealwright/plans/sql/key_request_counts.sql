WITH refs AS (
  SELECT DISTINCT reference, key_id FROM (
    SELECT key_id AS reference, key_id FROM master_keys
    UNION ALL SELECT alias, key_id FROM master_keys WHERE alias IS NOT NULL
    UNION ALL SELECT key_path, key_id FROM master_keys)),
per_key AS (
  SELECT refs.key_id, count(*) AS n FROM job_requests JOIN refs ON job_requests.kms_key_id = refs.reference GROUP BY 1)
SELECT m.key_id, m.key_state, m.key_state = 'Enabled' AND m.key_material IS NOT NULL AS usable,
       CAST(coalesce(per_key.n, 0) AS BIGINT) AS n_requests,
       CAST(CASE WHEN m.key_state = 'Enabled' AND m.key_material IS NOT NULL THEN 0 ELSE coalesce(per_key.n, 0) END AS BIGINT)
         AS n_blocked
FROM master_keys m LEFT JOIN per_key ON per_key.key_id = m.key_id
