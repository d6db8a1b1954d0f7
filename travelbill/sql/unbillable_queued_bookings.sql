-- Queued bookings without a billable item, with the first reason that holds.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), billed AS (
    SELECT t.booking_id FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
      AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
    UNION
    SELECT s.booking_id FROM booking_services s JOIN queued q ON s.booking_id = q.booking_id
    WHERE upper(trim(s.kind)) = 'SRV' AND NOT coalesce(s.used, false) AND NOT coalesce(s.void, false)
), items AS (
    SELECT booking_id, NOT coalesce(used, false) AND NOT coalesce(void, false) AS live FROM air_tickets
    UNION ALL
    SELECT booking_id, NOT coalesce(used, false) AND NOT coalesce(void, false) FROM booking_services
    WHERE upper(trim(kind)) = 'SRV'
), stats AS (
    SELECT booking_id, count(*) AS n, count(*) FILTER (WHERE live) AS live FROM items GROUP BY 1
)
SELECT q.booking_id,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'no_items'
            WHEN coalesce(s.live, 0) = 0 THEN 'used_or_void'
            WHEN coalesce(upper(trim(q.client_code)) IN (SELECT k FROM blocked), false) THEN 'client_opted_out'
            ELSE 'no_segments' END AS reason
FROM queued q LEFT JOIN stats s ON s.booking_id = q.booking_id
WHERE q.booking_id NOT IN (SELECT booking_id FROM billed)
