-- Slot payments of tickets that carry no source payment.
WITH t AS (
    SELECT * FROM air_tickets WHERE ticket_id NOT IN (SELECT ticket_id FROM source_payments WHERE ticket_id IS NOT NULL)
), slots AS (
    SELECT ticket_id, 1 AS slot, coalesce(pay1_amount, 0) AS amount,
           CASE WHEN upper(trim(pay1_card_code)) IN ('', '0') THEN NULL ELSE upper(trim(pay1_card_code)) END AS card,
           coalesce(pay1_instalments, 1) AS inst
    FROM t
    UNION ALL
    SELECT ticket_id, 2, coalesce(pay2_amount, 0),
           CASE WHEN upper(trim(pay2_card_code)) IN ('', '0') THEN NULL ELSE upper(trim(pay2_card_code)) END, 1
    FROM t
)
SELECT ticket_id, slot, CASE WHEN card IS NOT NULL THEN 2 ELSE 1 END AS method_id, card AS card_code,
       CASE WHEN card IS NOT NULL THEN inst END AS instalments, CAST(amount AS DECIMAL(19,4)) AS amount
FROM slots WHERE amount > 0
UNION ALL
SELECT ticket_id, 0, 1, NULL, NULL, CAST(fare AS DECIMAL(19,4)) FROM t
WHERE coalesce(pay1_amount, 0) = 0 AND coalesce(pay2_amount, 0) = 0 AND fare > 0
