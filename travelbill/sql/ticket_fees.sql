-- Booking fees of concepts 1 and 2 attached to the tickets whose ten-digit number they carry.
WITH f AS (
    SELECT fee_id, booking_id, trim(concept) AS concept, amount, description,
           CASE WHEN length(trim(ticket_number)) >= 13 THEN substr(trim(ticket_number), 4) ELSE trim(ticket_number) END AS num
    FROM booking_fees WHERE trim(concept) IN ('1', '2')
), t AS (
    SELECT ticket_id, booking_id, upper(trim(fee_method)) AS fm,
           CASE WHEN length(trim(number)) >= 13 THEN substr(trim(number), 4) ELSE trim(number) END AS num
    FROM air_tickets
)
SELECT f.fee_id, t.ticket_id, f.concept, CAST(f.amount AS DECIMAL(19,4)) AS amount,
       CASE WHEN trim(coalesce(f.description, '')) <> '' THEN trim(f.description) ELSE 'Fee ' || f.num END AS description,
       CASE WHEN t.fm = 'TC' THEN 2 ELSE 1 END AS method_id
FROM f JOIN t ON t.booking_id = f.booking_id AND t.num = f.num
