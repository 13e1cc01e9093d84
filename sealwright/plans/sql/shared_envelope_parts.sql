, envelopes AS (
  SELECT encrypted_id, any_value(b) AS b, any_value(w) AS w, count(*) AS n FROM parsed WHERE ok GROUP BY encrypted_id),
parts AS (
  SELECT 'iv' AS part, lower(substr(hex(b), 2 * (4 + w) + 1, 32)) AS value, n FROM envelopes
  UNION ALL
  SELECT 'wrapped_key', lower(substr(hex(b), 9, 2 * w)), n FROM envelopes)
SELECT part, value, count(*) AS n_envelopes, sum(n)::BIGINT AS n_rows FROM parts GROUP BY 1, 2 HAVING count(*) >= 2
