SELECT id, name, birthdate, count(*) AS n_copies FROM user_order GROUP BY ALL HAVING count(*) >= 2
