-- Charge lines of every ticket: its source lines, else the fixed lines.
WITH src AS (
    SELECT c.ticket_id, 'source' AS source, c.line_id AS line_ref, upper(trim(c.code)) AS code,
           CASE trim(c.line_type) WHEN '1' THEN 'C' WHEN '2' THEN 'D' WHEN '3' THEN 'I' WHEN '4' THEN 'R' END AS kind,
           CAST(CASE WHEN trim(c.line_type) IN ('2', '4') THEN -c.amount ELSE c.amount END AS DECIMAL(19,4)) AS amount
    FROM source_charges c WHERE c.ticket_id IN (SELECT ticket_id FROM air_tickets)
), t AS (
    SELECT ticket_id, coalesce(fare, 0) AS fare0, coalesce(vat, 0) AS vat0,
           coalesce(airport_tax, 0) AS at0, coalesce(fuel, 0) AS fu0, coalesce(other_tax, 0) AS ot0
    FROM air_tickets WHERE ticket_id NOT IN (SELECT ticket_id FROM source_charges WHERE ticket_id IS NOT NULL)
), fixed AS (
    SELECT ticket_id, 'TAR' AS code, 'C' AS kind, fare0 AS amount FROM t
    UNION ALL SELECT ticket_id, 'TUA', 'C', at0 FROM t
    UNION ALL SELECT ticket_id, 'CMB', 'C', fu0 FROM t
    UNION ALL SELECT ticket_id, 'OTR', 'C', CASE WHEN at0 >= 0 AND fu0 >= 0 AND ot0 >= 0 THEN ot0 - fu0 - at0 ELSE ot0 END FROM t
    UNION ALL SELECT ticket_id, 'IVA', 'I', vat0 FROM t
)
SELECT * FROM src
UNION ALL
SELECT ticket_id, 'fixed', CAST(NULL AS BIGINT), code, kind, CAST(amount AS DECIMAL(19,4))
FROM fixed WHERE code IN ('TAR', 'TUA', 'CMB') OR amount >= 0
