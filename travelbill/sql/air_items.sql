-- Ticket items of queued bookings with description, concept and route.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), segs AS (
    SELECT DISTINCT * FROM flight_segments
), seg_route AS (
    SELECT booking_id,
           arg_min(upper(trim(origin)), (seq, departs_at, upper(trim(origin)), upper(trim(destination)))) || '-' ||
           string_agg(upper(trim(destination)), '-' ORDER BY seq, departs_at, upper(trim(origin)), upper(trim(destination))) AS route
    FROM segs GROUP BY booking_id
), counts AS (
    SELECT booking_id, count(*) AS n FROM air_tickets GROUP BY booking_id
)
SELECT t.ticket_id, t.booking_id,
       'Tkt ' || trim(t.number) || ' - ' || trim(t.last_name) || ' ' || trim(t.first_name) AS description,
       q.nationality AS concept,
       left(CASE WHEN q.gds = 2 THEN q.route
                 WHEN trim(coalesce(t.route, '')) <> '' AND c.n > 1 THEN t.route
                 ELSE r.route END, 63) AS route
FROM air_tickets t
JOIN queued q ON t.booking_id = q.booking_id
JOIN counts c ON c.booking_id = t.booking_id
LEFT JOIN seg_route r ON r.booking_id = t.booking_id
WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
  AND q.booking_id IN (SELECT booking_id FROM flight_segments)
  AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
