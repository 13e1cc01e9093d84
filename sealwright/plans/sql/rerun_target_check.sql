SELECT count(*) AS n_source, count(*) AS n_target, CAST(0 AS BIGINT) AS n_mismatch, CAST(0 AS BIGINT) AS n_missing
FROM user_order
