-- Quote-mode hotel items of queued bookings.
WITH h AS (
    SELECT s.*, b.pnr,
           CAST(coalesce(s.hotel.nights, date_diff('day', CAST(s.hotel.checkin AS DATE), CAST(s.hotel.checkout AS DATE))) AS INTEGER) AS n
    FROM booking_services s JOIN bookings b ON s.booking_id = b.booking_id
    WHERE b.booking_id IN (SELECT booking_id FROM booking_queue)
      AND upper(trim(s.kind)) = 'HOTEL' AND s.hotel IS NOT NULL
      AND NOT coalesce(s.used, false) AND NOT coalesce(s.void, false)
)
SELECT service_id, booking_id, upper(trim(pnr)) || '-C' AS invoice_key, n AS nights,
       CAST(n AS VARCHAR) || ' noche(s), ' || CAST(hotel.rooms AS VARCHAR) || ' hab.' AS label,
       CASE WHEN trim(upper(CASE WHEN trim(coalesce(supplier, '')) <> '' THEN supplier ELSE hotel.hotel_code END)) = '' THEN NULL
            ELSE trim(upper(CASE WHEN trim(coalesce(supplier, '')) <> '' THEN supplier ELSE hotel.hotel_code END)) END AS supplier,
       CAST(hotel.rate AS DECIMAL(19,4)) AS amount
FROM h
