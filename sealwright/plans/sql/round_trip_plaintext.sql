SELECT name, birthdate, id AS decrypted_id FROM user_order
