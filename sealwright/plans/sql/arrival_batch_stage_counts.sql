-- An insert counts for the smallest arrival batch that it occurs in.
WITH firsts AS (SELECT insert_id, min(batch_id) AS batch_id, any_value(id) AS id FROM user_order_inserts GROUP BY 1),
new AS (SELECT batch_id, count(*) AS n_new, count(*) FILTER (WHERE id IS NULL) AS n_null_ids,
               count(*) FILTER (WHERE octet_length(encode(id)) > 2991) AS n_quarantined FROM firsts GROUP BY 1)
SELECT r.batch_id, r.n_received, coalesce(new.n_new, 0) AS n_new, coalesce(new.n_null_ids, 0) AS n_null_ids,
       coalesce(new.n_quarantined, 0) AS n_quarantined, coalesce(new.n_new, 0) - coalesce(new.n_quarantined, 0) AS n_appended
FROM (SELECT batch_id, count(*) AS n_received FROM user_order_inserts GROUP BY 1) r LEFT JOIN new USING (batch_id)
