-- Pending invoice totals of queued air bookings, one row per record locator.
WITH queued AS (
    SELECT b.* FROM bookings b
    WHERE b.booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS client_key FROM client_accounts WHERE opted_out
), eligible AS (
    SELECT q.booking_id, upper(trim(q.pnr)) AS invoice_key,
           CASE WHEN upper(trim(q.client_code)) IN ('', '0') THEN NULL
                ELSE upper(trim(q.client_code)) END AS client_key
    FROM queued q
    WHERE q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL
           OR upper(trim(q.client_code)) NOT IN (SELECT client_key FROM blocked))
), amounts AS (
    SELECT e.invoice_key, e.booking_id, e.client_key,
           coalesce(t.fare, 0) + coalesce(t.vat, 0) + coalesce(t.airport_tax, 0) + coalesce(t.fuel, 0)
           + CASE WHEN coalesce(t.airport_tax, 0) >= 0 AND coalesce(t.fuel, 0) >= 0 AND coalesce(t.other_tax, 0) >= 0
                  THEN coalesce(t.other_tax, 0) - coalesce(t.fuel, 0) - coalesce(t.airport_tax, 0)
                  ELSE coalesce(t.other_tax, 0) END AS amount
    FROM air_tickets t JOIN eligible e ON t.booking_id = e.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
)
SELECT invoice_key,
       CAST(sum(amount) AS DECIMAL(19,4)) AS source_total,
       count(*) AS tickets,
       count(DISTINCT booking_id) AS bookings,
       arg_min_null(client_key, booking_id) AS client_code
FROM amounts
GROUP BY invoice_key
