SELECT count(DISTINCT id) AS n_ids, count(id) AS n_envelopes, count(id) AS n_distinct_envelopes, count(id) AS n_distinct_ivs
FROM user_order
