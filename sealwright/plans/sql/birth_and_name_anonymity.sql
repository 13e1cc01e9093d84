WITH grouped AS (
  SELECT 'name' AS column_set, COUNT(DISTINCT id) AS k, COUNT(*) AS n FROM user_order GROUP BY name
  UNION ALL SELECT 'birthdate', COUNT(DISTINCT id), COUNT(*) FROM user_order GROUP BY birthdate
  UNION ALL SELECT 'name,birthdate', COUNT(DISTINCT id), COUNT(*) FROM user_order GROUP BY name, birthdate
)
SELECT column_set, k, COUNT(*) AS n_groups, CAST(SUM(n) AS BIGINT) AS n_rows FROM grouped GROUP BY column_set, k
