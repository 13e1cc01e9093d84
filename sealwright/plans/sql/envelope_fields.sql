SELECT id, encrypted_id, w AS wrapped_bytes,
       CASE WHEN ok THEN octet_length(b) - 20 - w END AS cipher_bytes,
       CASE WHEN encrypted_id IS NOT NULL THEN ok END AS well_formed
FROM parsed
