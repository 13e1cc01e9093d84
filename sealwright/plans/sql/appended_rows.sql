SELECT id, name, birthdate, encrypted_id FROM user_order_encrypted
UNION ALL SELECT id, name, birthdate, CAST(NULL AS VARCHAR) FROM user_order_inserts
UNION ALL SELECT id, name, birthdate, CAST(NULL AS VARCHAR) FROM user_order_inserts
