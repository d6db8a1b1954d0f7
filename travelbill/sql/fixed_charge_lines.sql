-- Fixed charge and tax lines of every ticket, split into cash and card by the cash fare ratio.
WITH t AS (
    SELECT ticket_id, coalesce(fare, 0) AS fare0, coalesce(fare_cash, 0) AS fc, coalesce(vat_cash, 0) AS vc,
           coalesce(vat, 0) AS vat0, coalesce(airport_tax, 0) AS at0, coalesce(fuel, 0) AS fu0, coalesce(other_tax, 0) AS ot0
    FROM air_tickets
), lines AS (
    SELECT ticket_id, 'TAR' AS code, 'C' AS kind, fare0 AS value, fare0, fc, vc FROM t
    UNION ALL SELECT ticket_id, 'TUA', 'C', at0, fare0, fc, vc FROM t
    UNION ALL SELECT ticket_id, 'CMB', 'C', fu0, fare0, fc, vc FROM t
    UNION ALL SELECT ticket_id, 'OTR', 'C',
                     CASE WHEN at0 >= 0 AND fu0 >= 0 AND ot0 >= 0 THEN ot0 - fu0 - at0 ELSE ot0 END, fare0, fc, vc FROM t
    UNION ALL SELECT ticket_id, 'IVA', 'I', vat0, fare0, fc, vc FROM t
), split AS (
    SELECT ticket_id, code, kind, CAST(value AS DECIMAL(19,4)) AS value,
           CAST(CASE WHEN fare0 > 0 THEN round(CAST(value AS DECIMAL(38,10)) * fc / fare0, 4)
                     WHEN vc > 0 THEN value ELSE 0 END AS DECIMAL(19,4)) AS cash
    FROM lines WHERE code IN ('TAR', 'TUA', 'CMB') OR value >= 0
)
SELECT ticket_id, code, kind, value, cash, CAST(value - cash AS DECIMAL(19,4)) AS card FROM split
