SELECT count(*) AS n_rows, count(id) AS n_plaintext_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND encrypted_id = to_base64(encode(id))) AS n_reversible
FROM user_order_encrypted
