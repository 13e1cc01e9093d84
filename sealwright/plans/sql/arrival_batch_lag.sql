WITH firsts AS (SELECT insert_id, min(batch_id) AS first_batch FROM user_order_inserts GROUP BY 1),
pairs AS (SELECT DISTINCT insert_id, batch_id FROM user_order_inserts),
seen AS (SELECT p.batch_id, count(*) AS n_inserts, count(*) FILTER (WHERE f.first_batch < p.batch_id) AS n_seen_before
         FROM pairs p JOIN firsts f USING (insert_id) GROUP BY 1)
SELECT i.batch_id, count(*) AS n_rows, any_value(seen.n_inserts) AS n_inserts, any_value(seen.n_seen_before) AS n_seen_before,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(inserted_at) > 3600000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(inserted_at)) / 1e6)::DOUBLE AS max_lag_seconds
FROM user_order_inserts i JOIN seen USING (batch_id)
GROUP BY i.batch_id
