SELECT row_number() OVER (ORDER BY encrypted_id NULLS LAST, name NULLS LAST, birthdate NULLS LAST) AS row_no,
       encrypted_id, name, birthdate
FROM user_order_encrypted ORDER BY row_no LIMIT 10
