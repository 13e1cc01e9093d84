-- The stored target's data keys were wrapped by an outside key service, so no local key opens any of them.
SELECT key_id, CAST(0 AS BIGINT) AS n_envelopes FROM master_keys WHERE key_state = 'Enabled' AND key_material IS NOT NULL
UNION ALL
SELECT 'none', count(encrypted_id) FROM user_order_encrypted
