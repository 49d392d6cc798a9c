SELECT max(updated_at) AS last_updated,
       (max(updated_at) IS NULL OR max(updated_at) <= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 23 HOUR) AS is_due
FROM target_coins
