SELECT 'user_order' AS table_name, true AS table_exists, count(*) AS n_rows, 3 AS n_columns FROM user_order
UNION ALL SELECT 'user_order_missing', false, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER)
