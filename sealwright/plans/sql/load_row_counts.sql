SELECT count(*) AS n_source, count(*) AS n_encrypted, count(*) AS n_target FROM user_order
