-- The 50 lowest distinct queued booking ids.
SELECT DISTINCT booking_id FROM booking_queue ORDER BY booking_id LIMIT 50
