-- Services of bookings from reservation systems 1 and 2.
SELECT s.service_id, s.booking_id, b.gds FROM booking_services s JOIN bookings b ON s.booking_id = b.booking_id
WHERE b.gds IN (1, 2)
