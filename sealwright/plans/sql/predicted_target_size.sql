WITH c AS (
  SELECT id, CASE WHEN id IS NOT NULL
                  THEN 4 * ceil((20 + 60 + 16 * (octet_length(encode(id)) // 16 + 1)) / 3) END AS chars
  FROM user_order)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_ids,
       CAST(coalesce(sum(chars), 0) AS BIGINT) AS envelope_chars_total, CAST(max(chars) AS INTEGER) AS max_envelope_chars,
       count(*) FILTER (WHERE chars > 4096) AS n_over_width
FROM c
