-- Quote-mode car-rental items of queued bookings.
SELECT s.service_id, s.booking_id, upper(trim(b.pnr)) || '-C' AS invoice_key,
       'Desde ' || s.car.city || ' hasta ' || strftime(s.car.dropoff_at, '%Y-%m-%d') AS description,
       CASE WHEN trim(upper(s.supplier)) = '' THEN NULL ELSE trim(upper(s.supplier)) END AS supplier,
       CAST(s.car.rate AS DECIMAL(19,4)) AS amount
FROM booking_services s JOIN bookings b ON s.booking_id = b.booking_id
WHERE b.booking_id IN (SELECT booking_id FROM booking_queue)
  AND upper(trim(s.kind)) = 'AUTO' AND s.car IS NOT NULL
  AND NOT coalesce(s.used, false) AND NOT coalesce(s.void, false)
