SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, id) AS INTEGER) AS rank, id, n_rows,
       CAST(octet_length(encode(id)) AS INTEGER) AS id_bytes
FROM (SELECT id, count(*) AS n_rows FROM user_order WHERE id IS NOT NULL GROUP BY id)
ORDER BY n_rows DESC, id LIMIT 10
