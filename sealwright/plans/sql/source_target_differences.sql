WITH s AS (SELECT id, name, birthdate, count(*) AS n FROM user_order GROUP BY ALL),
t AS (SELECT id, name, birthdate, count(*) AS n FROM user_order_encrypted GROUP BY ALL)
SELECT coalesce(s.id, t.id) AS id, coalesce(s.name, t.name) AS name, coalesce(s.birthdate, t.birthdate) AS birthdate,
       coalesce(s.n, 0) AS n_source, coalesce(t.n, 0) AS n_target
FROM s FULL OUTER JOIN t
  ON s.id IS NOT DISTINCT FROM t.id AND s.name IS NOT DISTINCT FROM t.name AND s.birthdate IS NOT DISTINCT FROM t.birthdate
WHERE coalesce(s.n, 0) <> coalesce(t.n, 0)
