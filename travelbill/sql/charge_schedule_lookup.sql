-- Distinct charge and tax schedule per (concept, client) of services.
WITH pairs AS (
    SELECT DISTINCT
           CASE WHEN upper(trim(s.concept)) IN ('', '0') THEN NULL ELSE upper(trim(s.concept)) END AS concept,
           CASE WHEN upper(trim(b.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(b.client_code)) END AS client_code
    FROM booking_services s LEFT JOIN bookings b ON b.booking_id = s.booking_id
    WHERE upper(trim(s.concept)) NOT IN ('', '0')
), cat AS (
    SELECT upper(trim(client_code)) AS client_code, min(CASE WHEN upper(trim(fiscal_category)) IN ('', '0') THEN NULL ELSE upper(trim(fiscal_category)) END) AS fc
    FROM client_accounts GROUP BY 1
), sched AS (
    SELECT schedule_id,
           CASE WHEN upper(trim(concept_code)) IN ('', '0') THEN NULL ELSE upper(trim(concept_code)) END AS concept_code,
           CASE WHEN upper(trim(client_code)) IN ('', '0') THEN NULL ELSE upper(trim(client_code)) END AS s_client,
           CASE WHEN upper(trim(fiscal_category)) IN ('', '0') THEN NULL ELSE upper(trim(fiscal_category)) END AS s_cat,
           CASE WHEN upper(trim(charge_code)) IN ('', '0') THEN NULL ELSE upper(trim(charge_code)) END AS charge_code,
           upper(trim(charge_type)) AS charge_type, charge_order,
           CASE WHEN upper(trim(tax_code)) IN ('', '0') THEN NULL ELSE upper(trim(tax_code)) END AS tax_code,
           upper(trim(tax_type)) AS tax_type, CAST(rate AS DECIMAL(8,4)) AS rate
    FROM charge_schedule
), p AS (
    SELECT pairs.*, cat.fc, EXISTS (SELECT 1 FROM sched c WHERE c.s_cat = cat.fc AND c.concept_code = pairs.concept) AS has_cat
    FROM pairs LEFT JOIN cat ON cat.client_code = pairs.client_code
), rows AS (
    SELECT p.concept, p.client_code, s.* FROM p JOIN sched s
      ON s.concept_code = p.concept AND s.s_client IS NULL AND s.s_cat IS NULL
    WHERE NOT p.has_cat
      AND NOT (s.tax_code IS NULL AND EXISTS (SELECT 1 FROM sched o WHERE o.s_client = p.client_code
               AND (o.concept_code IS NULL OR o.concept_code = p.concept) AND o.charge_code = s.charge_code))
    UNION ALL
    SELECT p.concept, p.client_code, s.* FROM p JOIN sched s ON s.s_cat = p.fc AND s.concept_code = p.concept
    UNION ALL
    SELECT p.concept, p.client_code, s.* FROM p JOIN sched s
      ON s.s_client = p.client_code AND (s.concept_code IS NULL OR s.concept_code = p.concept)
)
SELECT DISTINCT concept, client_code, schedule_id, charge_code, charge_type, charge_order, tax_code, tax_type, rate
FROM rows WHERE charge_code IS NOT NULL
