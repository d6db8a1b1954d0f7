-- Cash and card source payments of queued bookings.
SELECT payment_id, booking_id, ticket_id, service_id, seq,
       CASE upper(trim(method)) WHEN 'EFE' THEN 1 ELSE 2 END AS method_id,
       upper(trim(card_code)) AS card_code,
       coalesce(upper(trim(card_code)) IN ('VI', 'MC', 'AX', 'DC'), false) AS card_known,
       coalesce(card_number, '') AS card_number, coalesce(voucher, '') AS voucher,
       coalesce(expiry, '') AS expiry, coalesce(approval, '') AS approval, instalments, amount
FROM source_payments
WHERE booking_id IN (SELECT booking_id FROM booking_queue) AND upper(trim(method)) IN ('EFE', 'TC')
