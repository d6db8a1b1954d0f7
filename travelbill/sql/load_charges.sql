-- Source charge lines of queued bookings, signed and typed.
SELECT line_id, booking_id, coalesce(ticket_id, 0) AS ticket_id, coalesce(service_id, 0) AS service_id, seq,
       upper(trim(code)) AS code,
       CASE trim(line_type) WHEN '1' THEN 'C' WHEN '2' THEN 'D' WHEN '3' THEN 'I' WHEN '4' THEN 'R' END AS kind,
       parent_code, CAST(coalesce(rate, 0) AS DECIMAL(8,4)) AS rate,
       CASE WHEN trim(line_type) IN ('2', '4') THEN -cash ELSE cash END AS cash,
       CASE WHEN trim(line_type) IN ('2', '4') THEN -card ELSE card END AS card,
       CASE WHEN trim(line_type) IN ('2', '4') THEN -amount ELSE amount END AS amount
FROM source_charges WHERE booking_id IN (SELECT booking_id FROM booking_queue)
