-- Route of each booking composed from its distinct segments.
WITH segs AS (SELECT DISTINCT * FROM flight_segments)
SELECT booking_id,
       arg_min(upper(trim(origin)), (seq, departs_at, upper(trim(origin)), upper(trim(destination)))) || '-' ||
       string_agg(upper(trim(destination)), '-' ORDER BY seq, departs_at, upper(trim(origin)), upper(trim(destination))) AS route
FROM segs GROUP BY booking_id
