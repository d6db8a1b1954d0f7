-- Ticket and flight summary of each booking.
WITH tk AS (SELECT booking_id, count(*) AS n FROM air_tickets GROUP BY 1),
     sg AS (SELECT booking_id, count(*) AS n, min(departs_at) AS d, max(arrives_at) AS a
            FROM (SELECT DISTINCT * FROM flight_segments) GROUP BY 1)
SELECT b.booking_id, coalesce(tk.n, 0) AS tickets, coalesce(sg.n, 0) AS segments,
       sg.d AS first_departure, sg.a AS last_arrival
FROM bookings b LEFT JOIN tk ON tk.booking_id = b.booking_id LEFT JOIN sg ON sg.booking_id = b.booking_id
