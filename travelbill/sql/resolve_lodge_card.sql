-- Fee card of every ticket with a fee: the client's lodge card when the ticket was paid with it, else the fee's own.
WITH lodge AS (
    SELECT upper(trim(client_code)) AS k,
           arg_min(CASE WHEN upper(trim(lodge_card_code)) IN ('', '0') THEN NULL ELSE upper(trim(lodge_card_code)) END, client_code) AS code,
           arg_min(nullif(trim(lodge_card_number), ''), client_code) AS num
    FROM client_accounts WHERE upper(trim(client_code)) NOT IN ('', '0') GROUP BY 1
), t AS (
    SELECT a.ticket_id,
           CASE WHEN upper(trim(a.fee_method)) IN ('', '0') THEN NULL ELSE upper(trim(a.fee_method)) END AS fm,
           CASE WHEN upper(trim(a.fee_card_code)) IN ('', '0') THEN NULL ELSE upper(trim(a.fee_card_code)) END AS fc,
           nullif(trim(a.fee_card_number), '') AS fn,
           CASE WHEN upper(trim(a.pay1_card_code)) IN ('', '0') THEN NULL ELSE upper(trim(a.pay1_card_code)) END AS p1,
           l.code, l.num
    FROM air_tickets a LEFT JOIN bookings b ON b.booking_id = a.booking_id LEFT JOIN lodge l ON l.k = upper(trim(b.client_code))
    WHERE a.fee IS NOT NULL
)
SELECT ticket_id,
       CASE WHEN code IS NOT NULL AND p1 = code THEN 'TC' ELSE fm END AS fee_method,
       CASE WHEN code IS NOT NULL AND p1 = code THEN code ELSE fc END AS card_code,
       CASE WHEN code IS NOT NULL AND p1 = code THEN num ELSE fn END AS card_number
FROM t
