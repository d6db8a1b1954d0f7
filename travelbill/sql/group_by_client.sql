-- Invoice key of every billable ticket, 10 tickets of a client per invoice at most.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), bt AS (
    SELECT t.ticket_id, t.booking_id, upper(trim(q.pnr)) AS locator,
           CASE WHEN upper(trim(q.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(q.client_code)) END AS client
    FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
      AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
)
SELECT ticket_id,
       CASE WHEN client IS NULL THEN locator
            ELSE client || '-' || CAST((row_number() OVER (PARTITION BY client ORDER BY booking_id, ticket_id) - 1) // 10 AS VARCHAR) END AS invoice_key
FROM bt
