SELECT id, CAST(octet_length(encode(id)) AS INTEGER) AS id_bytes,
       CAST(4 * ceil((20 + 60 + 16 * (octet_length(encode(id)) // 16 + 1)) / 3) AS INTEGER) AS envelope_chars,
       count(*) AS n_rows
FROM user_order_inserts
WHERE id IS NOT NULL AND 4 * ceil((20 + 60 + 16 * (octet_length(encode(id)) // 16 + 1)) / 3) > 4096
GROUP BY id
