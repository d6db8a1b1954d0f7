-- Destination of each booking's first segment, else XXX.
WITH firsts AS (
    SELECT booking_id, arg_min(upper(trim(destination)), (seq, departs_at)) AS destination
    FROM flight_segments GROUP BY booking_id
)
SELECT b.booking_id, coalesce(f.destination, 'XXX') AS destination
FROM bookings b LEFT JOIN firsts f ON f.booking_id = b.booking_id
