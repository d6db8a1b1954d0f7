-- VAT of each ticket's agency fee: 19 % domestic, international rate 0 falls back to 19 %.
WITH t AS (
    SELECT a.ticket_id, a.fee, upper(trim(a.fee_method)) AS fm, coalesce(b.nationality = 1, false) AS domestic
    FROM air_tickets a LEFT JOIN bookings b ON b.booking_id = a.booking_id WHERE a.fee > 0
), r AS (
    SELECT *, CAST(19 AS DECIMAL(8,4)) AS rate, CAST(round(fee * 19 * 0.01, 2) AS DECIMAL(19,4)) AS vat FROM t
)
SELECT ticket_id, CASE WHEN domestic THEN 'CAN' ELSE 'CAI' END AS fee_code, rate, vat,
       CAST(CASE WHEN coalesce(fm = 'TC', false) THEN 0 ELSE vat END AS DECIMAL(19,4)) AS cash_vat,
       CAST(CASE WHEN coalesce(fm = 'TC', false) THEN vat ELSE 0 END AS DECIMAL(19,4)) AS card_vat
FROM r
