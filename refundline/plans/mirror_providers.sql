SELECT *, -1 AS insert_user_id, TIMESTAMP '2026-11-16 12:00:00' AS insert_ts, NULL AS update_ts FROM provider_view
