-- Nationality of every ticket (its booking's) and service (own, booking's, else 1).
SELECT 'AIRE' AS kind, t.ticket_id AS item_id, b.nationality
FROM air_tickets t LEFT JOIN bookings b ON b.booking_id = t.booking_id
UNION ALL
SELECT 'SRV', s.service_id, coalesce(s.nationality, b.nationality, 1)
FROM booking_services s LEFT JOIN bookings b ON b.booking_id = s.booking_id
