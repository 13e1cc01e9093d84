SELECT row_no, CASE WHEN length(encrypted_id) > 50 THEN left(encrypted_id, 50) || '...' ELSE encrypted_id END AS shown,
       name, birthdate
FROM (SELECT row_number() OVER (ORDER BY encrypted_id NULLS LAST, name NULLS LAST, birthdate NULLS LAST) AS row_no,
             encrypted_id, name, birthdate
      FROM user_order_encrypted)
WHERE row_no <= 10
