SELECT insert_id, batch_id, id, name, birthdate, inserted_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY received_at) AS k FROM user_order_inserts)
WHERE k = 1
