WITH refs AS (
  SELECT key_id AS reference, 0 AS rank, key_id, key_state, key_state = 'Enabled' AND key_material IS NOT NULL AS usable FROM master_keys
  UNION ALL SELECT alias, 1, key_id, key_state, key_state = 'Enabled' AND key_material IS NOT NULL FROM master_keys WHERE alias IS NOT NULL
  UNION ALL SELECT key_path, 2, key_id, key_state, key_state = 'Enabled' AND key_material IS NOT NULL FROM master_keys),
best AS (SELECT reference, arg_min(key_id, rank) AS key_id, arg_min(key_state, rank) AS key_state,
                arg_min(usable, rank) AS usable FROM refs GROUP BY reference)
SELECT r.reference, best.key_id, best.key_state, coalesce(best.usable, false) AS usable, r.n_requests
FROM (SELECT kms_key_id AS reference, count(*) AS n_requests FROM job_requests WHERE kms_key_id IS NOT NULL GROUP BY 1) r
LEFT JOIN best ON best.reference = r.reference
