-- Invoice-mode billable items of queued bookings: tickets keyed by locator, services by locator plus -C.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), air AS (
    SELECT t.ticket_id AS item_id, 'AIRE' AS kind, q.booking_id, upper(trim(q.pnr)) AS invoice_key,
           CASE WHEN upper(trim(q.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(q.client_code)) END AS client_code,
           q.nationality,
           CAST(coalesce(t.fare, 0) + coalesce(t.vat, 0) + coalesce(t.airport_tax, 0) + coalesce(t.fuel, 0)
                + CASE WHEN coalesce(t.airport_tax, 0) >= 0 AND coalesce(t.fuel, 0) >= 0 AND coalesce(t.other_tax, 0) >= 0
                       THEN coalesce(t.other_tax, 0) - coalesce(t.fuel, 0) - coalesce(t.airport_tax, 0)
                       ELSE coalesce(t.other_tax, 0) END AS DECIMAL(19,4)) AS source_amount
    FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
      AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
), srv AS (
    SELECT s.service_id AS item_id, 'SRV' AS kind, q.booking_id, upper(trim(q.pnr)) || '-C' AS invoice_key,
           CASE WHEN upper(trim(q.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(q.client_code)) END AS client_code,
           coalesce(s.nationality, q.nationality, 1) AS nationality,
           CAST(coalesce(s.fare, 0) + coalesce(s.vat, 0) + coalesce(s.other_tax, 0) AS DECIMAL(19,4)) AS source_amount
    FROM booking_services s JOIN queued q ON s.booking_id = q.booking_id
    WHERE upper(trim(s.kind)) = 'SRV' AND NOT coalesce(s.used, false) AND NOT coalesce(s.void, false)
)
SELECT * FROM air UNION ALL SELECT * FROM srv
