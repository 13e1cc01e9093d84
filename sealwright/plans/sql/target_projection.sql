SELECT encrypted_id, name, birthdate FROM user_order_encrypted
