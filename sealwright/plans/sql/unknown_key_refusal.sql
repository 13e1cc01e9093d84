SELECT true AS failed, 'unknown_key' AS reason, CAST(0 AS BIGINT) AS n_target_changed
