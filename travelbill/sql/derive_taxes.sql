-- Source charge lines with zero-valued taxes computed from their parent charge and rate.
WITH l AS (
    SELECT line_id, booking_id, ticket_id, service_id, upper(trim(code)) AS code, upper(trim(parent_code)) AS parent_code,
           upper(trim(line_type)) AS line_type, rate, cash, card, amount
    FROM source_charges
), parents AS (
    SELECT booking_id, ticket_id, service_id, code, arg_min({'amount': amount, 'cash': cash, 'card': card}, line_id) AS p
    FROM l WHERE line_type = '1' AND amount <> 0 GROUP BY 1, 2, 3, 4
)
SELECT l.line_id,
       CAST(CASE WHEN d THEN round(p.p.amount * l.rate * 0.01, 2) ELSE l.amount END AS DECIMAL(19,4)) AS amount,
       CAST(CASE WHEN d THEN round(p.p.cash * l.rate * 0.01, 2) ELSE l.cash END AS DECIMAL(19,4)) AS cash,
       CAST(CASE WHEN d THEN round(p.p.card * l.rate * 0.01, 2) ELSE l.card END AS DECIMAL(19,4)) AS card,
       coalesce(d, false) AS derived
FROM l
LEFT JOIN parents p
  ON l.line_type = '3' AND l.amount = 0 AND l.rate > 0
 AND p.booking_id IS NOT DISTINCT FROM l.booking_id AND p.ticket_id IS NOT DISTINCT FROM l.ticket_id
 AND p.service_id IS NOT DISTINCT FROM l.service_id AND p.code = l.parent_code,
LATERAL (SELECT p.p IS NOT NULL AS d)
