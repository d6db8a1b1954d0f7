-- Header fields of each pending air invoice from its lowest booking.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), keys AS (
    SELECT upper(trim(q.pnr)) AS invoice_key, min(q.booking_id) AS booking_id
    FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
      AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
    GROUP BY 1
)
SELECT k.invoice_key, b.booking_id,
       CASE WHEN upper(trim(b.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(b.client_code)) END AS client_code,
       CASE WHEN upper(trim(b.branch)) IN ('', '0') THEN NULL ELSE upper(trim(b.branch)) END AS branch,
       CASE WHEN upper(trim(b.implant)) IN ('', '0') THEN NULL ELSE upper(trim(b.implant)) END AS implant,
       CASE WHEN upper(trim(b.agent)) IN ('', '0') THEN NULL ELSE upper(trim(b.agent)) END AS agent,
       CASE WHEN upper(trim(b.seller)) IN ('', '0') THEN NULL ELSE upper(trim(b.seller)) END AS seller,
       b.booked_at
FROM keys k JOIN bookings b ON b.booking_id = k.booking_id
