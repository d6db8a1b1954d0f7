-- Ticket amounts normalised for billing.
WITH exempt AS (
    SELECT DISTINCT upper(trim(client_code)) AS code FROM client_accounts WHERE vat_exempt
), t AS (
    SELECT a.*, b.gds, coalesce(upper(trim(b.client_code)) IN (SELECT code FROM exempt), false) AS is_exempt,
           coalesce(a.airport_tax, 0) AS at0, coalesce(a.fuel, 0) AS fu0, coalesce(a.other_tax, 0) AS ot0,
           coalesce(a.fee, 0) AS fee0, coalesce(a.fee_vat, 0) AS fv0
    FROM air_tickets a LEFT JOIN bookings b ON b.booking_id = a.booking_id
)
SELECT ticket_id,
       CAST(at0 AS DECIMAL(19,4)) AS airport_tax,
       CAST(fu0 AS DECIMAL(19,4)) AS fuel,
       CAST(CASE WHEN at0 >= 0 AND fu0 >= 0 AND ot0 >= 0 THEN ot0 - fu0 - at0 ELSE ot0 END AS DECIMAL(19,4)) AS other_tax,
       CAST(CASE WHEN is_exempt THEN fee0 + fv0 ELSE fee0 END AS DECIMAL(19,4)) AS fee,
       CAST(CASE WHEN is_exempt THEN 0 ELSE fv0 END AS DECIMAL(19,4)) AS fee_vat,
       CAST(CASE WHEN gds = 1 AND conjunctions > 0 THEN conjunctions - 1 ELSE conjunctions END AS INTEGER) AS conjunctions,
       CAST(CASE WHEN partial_pct > 0 AND partial_pct < 100 THEN 100 - partial_pct ELSE partial_pct END AS DECIMAL(19,4)) AS partial_pct
FROM t
