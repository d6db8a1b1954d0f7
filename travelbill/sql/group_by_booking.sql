-- Invoice key of every billable item: the locator for tickets, locator plus -C for services.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
)
SELECT 'AIRE' AS kind, t.ticket_id AS item_id, upper(trim(q.pnr)) AS invoice_key
FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
  AND q.booking_id IN (SELECT booking_id FROM flight_segments)
  AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
UNION ALL
SELECT 'SRV', s.service_id, upper(trim(q.pnr)) || '-C'
FROM booking_services s JOIN queued q ON s.booking_id = q.booking_id
WHERE upper(trim(s.kind)) = 'SRV' AND NOT coalesce(s.used, false) AND NOT coalesce(s.void, false)
