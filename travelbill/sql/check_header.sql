-- Header violations of the pending air invoices: implant of another branch, blank seller.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), keys AS (
    SELECT upper(trim(q.pnr)) AS invoice_key, min(q.booking_id) AS booking_id
    FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
      AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
    GROUP BY 1
), h AS (
    SELECT keys.invoice_key,
           CASE WHEN upper(trim(b.branch)) IN ('', '0') THEN NULL ELSE upper(trim(b.branch)) END AS branch,
           CASE WHEN upper(trim(b.implant)) IN ('', '0') THEN NULL ELSE upper(trim(b.implant)) END AS implant,
           CASE WHEN upper(trim(b.seller)) IN ('', '0') THEN NULL ELSE upper(trim(b.seller)) END AS seller
    FROM keys JOIN bookings b ON b.booking_id = keys.booking_id
)
SELECT invoice_key, 'implant_branch' AS rule FROM h
WHERE implant IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM offices i JOIN offices br ON br.office_id = i.branch_id AND lower(trim(br.level)) = 'branch'
    WHERE lower(trim(i.level)) = 'implant' AND upper(trim(i.code)) = h.implant AND upper(trim(br.code)) = h.branch)
UNION ALL
SELECT invoice_key, 'seller_blank' FROM h WHERE seller IS NULL
