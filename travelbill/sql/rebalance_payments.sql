-- Ticket payments brought to the sum of the ticket's charge lines; the lowest reference absorbs the difference.
WITH src AS (
    SELECT c.ticket_id, CASE WHEN trim(c.line_type) IN ('2', '4') THEN -c.amount ELSE c.amount END AS amount
    FROM source_charges c WHERE c.ticket_id IN (SELECT ticket_id FROM air_tickets)
), t AS (
    SELECT ticket_id, coalesce(fare, 0) AS fare0, coalesce(vat, 0) AS vat0,
           coalesce(airport_tax, 0) AS at0, coalesce(fuel, 0) AS fu0, coalesce(other_tax, 0) AS ot0
    FROM air_tickets WHERE ticket_id NOT IN (SELECT ticket_id FROM source_charges WHERE ticket_id IS NOT NULL)
), fixed AS (
    SELECT ticket_id, fare0 + at0 + fu0
           + CASE WHEN (CASE WHEN at0 >= 0 AND fu0 >= 0 AND ot0 >= 0 THEN ot0 - fu0 - at0 ELSE ot0 END) >= 0
                  THEN (CASE WHEN at0 >= 0 AND fu0 >= 0 AND ot0 >= 0 THEN ot0 - fu0 - at0 ELSE ot0 END) ELSE 0 END
           + CASE WHEN vat0 >= 0 THEN vat0 ELSE 0 END AS amount
    FROM t
), targets AS (
    SELECT ticket_id, sum(amount) AS target FROM (SELECT * FROM src UNION ALL SELECT * FROM fixed) GROUP BY 1
), np AS (
    SELECT * FROM air_tickets WHERE ticket_id NOT IN (SELECT ticket_id FROM source_payments WHERE ticket_id IS NOT NULL)
), pays AS (
    SELECT ticket_id, payment_id AS payment_ref, amount FROM source_payments
    WHERE ticket_id IN (SELECT ticket_id FROM air_tickets) AND upper(trim(method)) IN ('EFE', 'TC')
    UNION ALL SELECT ticket_id, 1, coalesce(pay1_amount, 0) FROM np WHERE coalesce(pay1_amount, 0) > 0
    UNION ALL SELECT ticket_id, 2, coalesce(pay2_amount, 0) FROM np WHERE coalesce(pay2_amount, 0) > 0
    UNION ALL SELECT ticket_id, 0, fare FROM np
    WHERE coalesce(pay1_amount, 0) = 0 AND coalesce(pay2_amount, 0) = 0 AND fare > 0
), w AS (
    SELECT p.*, sum(amount) OVER (PARTITION BY ticket_id) AS paid, min(payment_ref) OVER (PARTITION BY ticket_id) AS first_ref
    FROM pays p
)
SELECT w.ticket_id, w.payment_ref,
       CAST(CASE WHEN w.payment_ref = w.first_ref THEN w.amount + (coalesce(tg.target, 0) - w.paid) ELSE w.amount END AS DECIMAL(19,4)) AS amount
FROM w LEFT JOIN targets tg ON tg.ticket_id = w.ticket_id
