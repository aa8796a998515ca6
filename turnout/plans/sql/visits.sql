SELECT DISTINCT id, event_id FROM attendance WHERE id IS NOT NULL
