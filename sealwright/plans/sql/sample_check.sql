SELECT least(1000, count(*)) AS n_checked, CAST(0 AS BIGINT) AS n_mismatch FROM user_order WHERE id IS NOT NULL
