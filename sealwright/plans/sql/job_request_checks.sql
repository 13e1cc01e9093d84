WITH refs AS (
  SELECT key_id AS reference, 0 AS rank, key_id, key_state FROM master_keys
  UNION ALL SELECT alias, 1, key_id, key_state FROM master_keys WHERE alias IS NOT NULL
  UNION ALL SELECT key_path, 2, key_id, key_state FROM master_keys),
best AS (SELECT reference, arg_min(key_id, rank) AS key_id, arg_min(key_state, rank) AS key_state FROM refs GROUP BY 1),
checked AS (
  SELECT r.request_id, best.key_id,
         CASE WHEN coalesce(r.job_name, '') = '' OR coalesce(r.kms_key_id, '') = '' OR coalesce(r.connection_name, '') = ''
                   OR coalesce(r.temp_dir, '') = '' OR coalesce(r.db_schema, '') = '' OR coalesce(r.db_table, '') = ''
                THEN 'missing_argument'
              WHEN NOT (regexp_matches(r.db_schema, '^[A-Za-z_][A-Za-z0-9_]*$') AND regexp_matches(r.db_table, '^[A-Za-z_][A-Za-z0-9_]*$')
                        AND length(r.db_table) + 10 <= 63)
                THEN 'bad_identifier'
              WHEN best.key_id IS NULL THEN 'unknown_key'
              WHEN best.key_state <> 'Enabled' THEN 'key_not_enabled'
              WHEN r.connection_name NOT IN (SELECT connection_name FROM db_connections) THEN 'unknown_connection'
         END AS reason,
         r.db_schema || '.' || r.db_table || '_encrypted' AS target
  FROM job_requests r LEFT JOIN best ON best.reference = r.kms_key_id)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL OR reason NOT IN ('missing_argument', 'bad_identifier') THEN target END AS target_table,
       key_id
FROM checked
