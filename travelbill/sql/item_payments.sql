-- Payments of every ticket: its cash and card source payments, else derived slot payments.
WITH t AS (
    SELECT * FROM air_tickets WHERE ticket_id NOT IN (SELECT ticket_id FROM source_payments WHERE ticket_id IS NOT NULL)
), slots AS (
    SELECT ticket_id, 1 AS slot, coalesce(pay1_amount, 0) AS amount,
           upper(trim(pay1_card_code)) NOT IN ('', '0') AS card FROM t
    UNION ALL
    SELECT ticket_id, 2, coalesce(pay2_amount, 0), upper(trim(pay2_card_code)) NOT IN ('', '0') FROM t
)
SELECT ticket_id, 'source' AS source, payment_id AS payment_ref,
       CASE upper(trim(method)) WHEN 'EFE' THEN 1 ELSE 2 END AS method_id, CAST(amount AS DECIMAL(19,4)) AS amount
FROM source_payments
WHERE ticket_id IN (SELECT ticket_id FROM air_tickets) AND upper(trim(method)) IN ('EFE', 'TC')
UNION ALL
SELECT ticket_id, 'derived', CAST(slot AS BIGINT), CASE WHEN coalesce(card, false) THEN 2 ELSE 1 END, CAST(amount AS DECIMAL(19,4))
FROM slots WHERE amount > 0
UNION ALL
SELECT ticket_id, 'derived', CAST(0 AS BIGINT), 1, CAST(fare AS DECIMAL(19,4)) FROM t
WHERE coalesce(pay1_amount, 0) = 0 AND coalesce(pay2_amount, 0) = 0 AND fare > 0
