SELECT message_id, arrived_at, payload
FROM feed_messages
WHERE payload IS NOT NULL
QUALIFY coalesce(
    lag(arrived_at) OVER (PARTITION BY payload ORDER BY arrived_at, message_id) < arrived_at - INTERVAL 1 HOUR, true)
