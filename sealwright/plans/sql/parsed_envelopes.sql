-- Shared prefix: user_order_encrypted with each value parsed as an envelope.
-- b: decoded bytes of strict padded Base64; w: the 4-byte big-endian length; ok: well-formed.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_matches(encrypted_id, '^[A-Za-z0-9+/]*={0,2}$') AND length(encrypted_id) % 4 = 0
              THEN try(from_base64(encrypted_id)) END AS b
  FROM user_order_encrypted),
q AS (
  SELECT *, CASE WHEN octet_length(b) >= 4 THEN ('0x' || substr(hex(b), 1, 8))::BIGINT END AS w FROM p),
parsed AS (
  SELECT *, coalesce(w > 0 AND octet_length(b) - 20 - w > 0 AND (octet_length(b) - 20 - w) % 16 = 0, false) AS ok
  FROM q)
