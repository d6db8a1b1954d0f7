-- Distinct flight segments of queued bookings with defaults and yyyy/MM/dd dates.
SELECT booking_id, seq, upper(trim(origin)) AS origin, upper(trim(destination)) AS destination,
       coalesce(upper(trim(carrier)), '') AS carrier, coalesce(upper(trim(cabin)), '') AS cabin,
       coalesce(flight, '') AS flight, coalesce(fare_basis, '') AS fare_basis,
       strftime(departs_at, '%Y/%m/%d') AS departs_on,
       CAST(coalesce(amount, 0) AS DECIMAL(19,4)) AS amount, CAST(coalesce(co2_kg, 0) AS DECIMAL(19,4)) AS co2_kg
FROM (SELECT DISTINCT * FROM flight_segments WHERE booking_id IN (SELECT booking_id FROM booking_queue))
