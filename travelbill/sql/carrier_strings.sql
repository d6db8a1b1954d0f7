-- Carrier string of each ticket from the legs of its route, else the booking's segment carriers.
WITH tr AS (
    SELECT t.ticket_id, t.booking_id,
           list_filter(list_transform(string_split_regex(replace(
               CASE WHEN trim(coalesce(t.route, '')) <> '' THEN t.route ELSE b.route END, '/ /', '/'), '[/-]'),
               lambda x: upper(trim(x))), lambda x: x <> '') AS p
    FROM air_tickets t LEFT JOIN bookings b ON b.booking_id = t.booking_id
), legs AS (
    SELECT ticket_id, booking_id, i AS leg, p[i] AS o, p[i + 1] AS d FROM tr, range(1, coalesce(len(p), 0)) r(i)
), flown AS (
    SELECT booking_id, upper(trim(origin)) AS o, upper(trim(destination)) AS d, arg_min(carrier, seq) AS carrier
    FROM flight_segments WHERE carrier IS NOT NULL GROUP BY 1, 2, 3
), by_leg AS (
    SELECT l.ticket_id, string_agg(f.carrier, '/' ORDER BY l.leg) AS c
    FROM legs l JOIN flown f ON f.booking_id = l.booking_id AND f.o = l.o AND f.d = l.d GROUP BY 1
), firsts AS (
    SELECT booking_id, carrier, min(seq) AS first_seq FROM flight_segments WHERE carrier IS NOT NULL GROUP BY 1, 2
), fallback AS (
    SELECT booking_id, string_agg(carrier, '/' ORDER BY first_seq, carrier) AS c FROM firsts GROUP BY 1
)
SELECT t.ticket_id, t.booking_id,
       left(coalesce(nullif(bl.c, ''), nullif(fb.c, '')), 47) AS carriers
FROM air_tickets t LEFT JOIN by_leg bl ON bl.ticket_id = t.ticket_id LEFT JOIN fallback fb ON fb.booking_id = t.booking_id
