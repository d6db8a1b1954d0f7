-- Client of each booking by code, else by tax id without its check digit.
WITH master AS (
    SELECT upper(trim(client_code)) AS code, tax_id FROM client_accounts
    WHERE upper(trim(client_code)) NOT IN ('', '0')
), by_tax AS (
    SELECT trim(regexp_replace(trim(tax_id), '-[^-]*$', '')) AS tax_key, min(code) AS code
    FROM master GROUP BY 1
)
SELECT b.booking_id,
       coalesce(m.code, t.code) AS client_code,
       CASE WHEN m.code IS NOT NULL THEN 'code' WHEN t.code IS NOT NULL THEN 'tax_id' END AS matched_by
FROM bookings b
LEFT JOIN (SELECT DISTINCT code FROM master) m ON m.code = upper(trim(b.client_code))
LEFT JOIN by_tax t ON t.tax_key = trim(b.client_tax_id) AND t.tax_key <> ''
