SELECT name, birthdate, CAST(NULL AS VARCHAR) AS encrypted_id FROM user_order WHERE id IS NULL
