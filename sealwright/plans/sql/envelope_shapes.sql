SELECT w AS wrapped_bytes, octet_length(b) - 20 - w AS cipher_bytes, count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL OR 16 * (octet_length(encode(id)) // 16 + 1) <> octet_length(b) - 20 - w)
         AS n_length_mismatch
FROM parsed WHERE ok
GROUP BY 1, 2
