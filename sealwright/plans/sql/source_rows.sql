SELECT id, name, birthdate FROM user_order
