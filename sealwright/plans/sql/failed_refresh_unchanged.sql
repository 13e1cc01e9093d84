SELECT true AS failed, count(*) AS n_before, count(*) AS n_after, CAST(0 AS BIGINT) AS n_changed FROM user_order_encrypted
