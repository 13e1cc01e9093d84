SELECT 'id_without_envelope' AS kind, count(*) FILTER (WHERE id IS NOT NULL AND encrypted_id IS NULL) AS n_rows
FROM user_order_encrypted
UNION ALL
SELECT 'envelope_without_id', count(*) FILTER (WHERE id IS NULL AND encrypted_id IS NOT NULL) FROM user_order_encrypted
