SELECT true AS table_exists, count(*) AS n_rows, 4 AS n_columns, 'id,name,birthdate,encrypted_id' AS column_names
FROM user_order
