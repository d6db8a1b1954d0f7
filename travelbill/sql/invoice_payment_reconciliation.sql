-- Charged and paid amounts of each pending air invoice and currency.
WITH eligible AS (
    SELECT b.booking_id, upper(trim(b.pnr)) AS invoice_key FROM bookings b
    WHERE b.booking_id IN (SELECT booking_id FROM booking_queue)
      AND b.booking_id IN (SELECT booking_id FROM flight_segments)
      AND NOT EXISTS (SELECT 1 FROM client_accounts c WHERE c.opted_out AND upper(trim(c.client_code)) = upper(trim(b.client_code)))
), t AS (
    SELECT a.*, e.invoice_key, coalesce(airport_tax, 0) AS tua, coalesce(fuel, 0) AS cmb, coalesce(other_tax, 0) AS o
    FROM air_tickets a JOIN eligible e ON e.booking_id = a.booking_id
    WHERE NOT coalesce(a.used, false) AND NOT coalesce(a.void, false)
), lines AS (
    SELECT ticket_id, sum(CASE WHEN trim(line_type) IN ('2', '4') THEN -amount ELSE amount END) AS charged
    FROM source_charges WHERE ticket_id IS NOT NULL GROUP BY ticket_id
), fixed AS (
    SELECT ticket_id, coalesce(fare, 0) + tua + cmb + greatest(coalesce(vat, 0), 0)
           + greatest(CASE WHEN tua >= 0 AND cmb >= 0 AND o >= 0 THEN o - tua - cmb ELSE o END, 0) AS charged
    FROM t
), source AS (
    SELECT ticket_id, sum(amount) FILTER (upper(trim(method)) = 'EFE') AS cash, sum(amount) FILTER (upper(trim(method)) = 'TC') AS card,
           count(*) FILTER (upper(trim(method)) IN ('EFE', 'TC')) AS n
    FROM source_payments WHERE ticket_id IS NOT NULL GROUP BY ticket_id
), slots AS (
    SELECT ticket_id, 1 AS slot, coalesce(pay1_amount, 0) AS amount, upper(trim(pay1_card_code)) AS card FROM t
    UNION ALL SELECT ticket_id, 2, coalesce(pay2_amount, 0), upper(trim(pay2_card_code)) FROM t
    UNION ALL SELECT ticket_id, 0, coalesce(fare, 0), NULL FROM t WHERE coalesce(pay1_amount, 0) = 0 AND coalesce(pay2_amount, 0) = 0
), derived AS (
    SELECT ticket_id, sum(amount) FILTER (coalesce(card, '') IN ('', '0')) AS cash,
           sum(amount) FILTER (coalesce(card, '') NOT IN ('', '0')) AS card, count(*) AS n
    FROM slots WHERE amount > 0 GROUP BY ticket_id
), paid AS (
    SELECT * FROM source UNION ALL SELECT * FROM derived WHERE ticket_id NOT IN (SELECT ticket_id FROM source)
)
SELECT t.invoice_key, upper(trim(t.currency)) AS currency, count(*) AS tickets,
       CAST(sum(coalesce(l.charged, f.charged)) AS DECIMAL(19,4)) AS charged,
       CAST(coalesce(sum(p.cash), 0) AS DECIMAL(19,4)) AS paid_cash,
       CAST(coalesce(sum(p.card), 0) AS DECIMAL(19,4)) AS paid_card,
       CAST(sum(coalesce(l.charged, f.charged)) - coalesce(sum(p.cash), 0) - coalesce(sum(p.card), 0) AS DECIMAL(19,4)) AS gap,
       count(*) FILTER (coalesce(p.n, 0) = 0) AS unpaid_tickets
FROM t JOIN fixed f ON f.ticket_id = t.ticket_id
LEFT JOIN lines l ON l.ticket_id = t.ticket_id LEFT JOIN paid p ON p.ticket_id = t.ticket_id
GROUP BY 1, 2
