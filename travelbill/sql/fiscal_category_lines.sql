-- Lines the client's fiscal category defines for each (concept, client) of services.
WITH pairs AS (
    SELECT DISTINCT
           CASE WHEN upper(trim(s.concept)) IN ('', '0') THEN NULL ELSE upper(trim(s.concept)) END AS concept,
           CASE WHEN upper(trim(b.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(b.client_code)) END AS client_code
    FROM booking_services s LEFT JOIN bookings b ON b.booking_id = s.booking_id
    WHERE upper(trim(s.concept)) NOT IN ('', '0')
), cat AS (
    SELECT upper(trim(client_code)) AS client_code, min(CASE WHEN upper(trim(fiscal_category)) IN ('', '0') THEN NULL ELSE upper(trim(fiscal_category)) END) AS fc
    FROM client_accounts GROUP BY 1
)
SELECT p.concept, p.client_code, s.schedule_id,
       CASE WHEN upper(trim(s.charge_code)) IN ('', '0') THEN NULL ELSE upper(trim(s.charge_code)) END AS charge_code,
       CASE WHEN upper(trim(s.tax_code)) IN ('', '0') THEN NULL ELSE upper(trim(s.tax_code)) END AS tax_code,
       CAST(s.rate AS DECIMAL(8,4)) AS rate
FROM pairs p JOIN cat ON cat.client_code = p.client_code
JOIN charge_schedule s ON upper(trim(s.fiscal_category)) = cat.fc AND upper(trim(s.concept_code)) = p.concept
