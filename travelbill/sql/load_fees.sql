-- Booking fees of queued bookings with the ticket number in its ten-digit form.
SELECT fee_id, booking_id,
       CASE WHEN length(trim(ticket_number)) >= 13 THEN substr(trim(ticket_number), 4) ELSE trim(ticket_number) END AS ticket_number,
       seq, concept, subcode, amount, description
FROM booking_fees WHERE booking_id IN (SELECT booking_id FROM booking_queue)
