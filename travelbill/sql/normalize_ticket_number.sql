-- Ticket numbers without the airline prefix.
SELECT ticket_id, CASE WHEN length(trim(number)) >= 13 THEN substr(trim(number), 4) ELSE trim(number) END AS number
FROM air_tickets
