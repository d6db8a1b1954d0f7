-- Tickets and services that may be billed (default: no enrolment requirement).
SELECT 'AIRE' AS kind, t.ticket_id AS item_id, t.booking_id
FROM air_tickets t LEFT JOIN bookings b ON b.booking_id = t.booking_id
WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
  AND (b.client_code IS NULL
       OR upper(trim(b.client_code)) NOT IN (SELECT upper(trim(client_code)) FROM client_accounts WHERE opted_out))
UNION ALL
SELECT 'SRV', service_id, booking_id FROM booking_services
WHERE NOT coalesce(used, false) AND NOT coalesce(void, false)
