, classed AS (
  SELECT CASE WHEN encrypted_id IS NULL THEN 'null'
              WHEN id IS NOT NULL AND encrypted_id = to_base64(encode(id)) THEN 'fallback'
              WHEN ok THEN 'envelope'
              ELSE 'malformed' END AS class
  FROM parsed)
SELECT c.class, CAST(count(classed.class) AS BIGINT) AS n_rows
FROM (VALUES ('envelope'), ('fallback'), ('malformed'), ('null')) AS c(class)
LEFT JOIN classed ON classed.class = c.class
GROUP BY c.class
