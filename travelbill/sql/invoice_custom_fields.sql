-- Custom fields of each pending invoice: read from remark lines, or computed by the ledger formulas.
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), pairs AS (
    SELECT upper(trim(q.pnr)) AS invoice_key, q.booking_id
    FROM air_tickets t JOIN queued q USING (booking_id)
    WHERE t.used IS NOT TRUE AND t.void IS NOT TRUE AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
    UNION
    SELECT upper(trim(q.pnr)) || '-C', q.booking_id
    FROM booking_services s JOIN queued q USING (booking_id)
    WHERE upper(trim(s.kind)) = 'SRV' AND s.used IS NOT TRUE AND s.void IS NOT TRUE
), specs(field, marker) AS (
    VALUES ('cost_center', 'CC-'), ('purchase_order', 'PO-'), ('reason', 'MOTIVO-')
), lines AS (
    SELECT booking_id, field, marker, list_filter(
        string_split(raw_text, chr(13) || chr(10)), lambda x: starts_with(x, 'RM') AND contains(x, marker))[-1] AS line
    FROM bookings, specs
), read AS (
    SELECT booking_id, field, rtrim(substr(line, strpos(line, marker) + length(marker))) AS value
    FROM lines WHERE line IS NOT NULL AND trim(substr(line, strpos(line, marker) + length(marker))) <> ''
), wide AS (
    SELECT b.booking_id, b.gds, coalesce(c.value, '') AS centre, coalesce(p.value, '') AS purchase, coalesce(r.value, '') AS reason
    FROM bookings b
    LEFT JOIN read c ON c.booking_id = b.booking_id AND c.field = 'cost_center'
    LEFT JOIN read p ON p.booking_id = b.booking_id AND p.field = 'purchase_order'
    LEFT JOIN read r ON r.booking_id = b.booking_id AND r.field = 'reason'
), found AS (
    SELECT booking_id, field, 0 AS formula_id, value FROM read
    UNION ALL SELECT booking_id, 'ledger_key', 1, centre || '-' || purchase FROM wide
    UNION ALL SELECT booking_id, 'ledger_key', 2, purchase FROM wide WHERE gds = 1
    UNION ALL SELECT booking_id, 'reason', 3, centre || reason FROM wide WHERE gds = 2
), best AS (
    SELECT booking_id, field, arg_max(rtrim(value), formula_id) AS value
    FROM found WHERE trim(value) <> '' GROUP BY booking_id, field
)
SELECT invoice_key, field, arg_min(value, booking_id) AS value FROM pairs JOIN best USING (booking_id) GROUP BY invoice_key, field
