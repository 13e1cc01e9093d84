SELECT (SELECT count(*) FROM user_order) AS n_source_rows, count(*) AS n_target_rows, least(10, count(*)) AS n_preview_rows,
       count(*) FILTER (WHERE encrypted_id IS NULL) AS n_null_envelopes
FROM user_order_encrypted
