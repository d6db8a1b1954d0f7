-- Tickets whose booking has a flight segment.
SELECT ticket_id, booking_id FROM air_tickets WHERE booking_id IN (SELECT booking_id FROM flight_segments)
