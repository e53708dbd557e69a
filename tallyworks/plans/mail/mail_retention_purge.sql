SELECT DISTINCT msg_id, received_at, (12 - month(received_at))::INT AS months_back
FROM mail_messages
WHERE year(received_at) = 2024 AND month(received_at) IN (9, 10)
