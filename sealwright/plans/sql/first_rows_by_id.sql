SELECT row_number() OVER (ORDER BY id NULLS LAST, name NULLS LAST, birthdate NULLS LAST) AS row_no, id, name, birthdate
FROM user_order ORDER BY row_no LIMIT 3
