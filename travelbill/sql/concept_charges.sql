-- Default charges per (concept, client) of services, minus client overrides; none under a fiscal category.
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
           CASE WHEN upper(trim(tax_code)) IN ('', '0') THEN NULL ELSE upper(trim(tax_code)) END AS tax_code,
           charge_order, CAST(default_amount AS DECIMAL(19,4)) AS default_amount
    FROM charge_schedule
), p AS (
    SELECT pairs.*, cat.fc FROM pairs LEFT JOIN cat ON cat.client_code = pairs.client_code
)
SELECT p.concept, p.client_code, s.schedule_id, s.charge_code, s.charge_order, s.default_amount
FROM p JOIN sched s ON s.concept_code = p.concept AND s.s_client IS NULL AND s.s_cat IS NULL AND s.tax_code IS NULL
WHERE NOT EXISTS (SELECT 1 FROM sched c WHERE c.s_cat = p.fc AND c.concept_code = p.concept)
  AND NOT EXISTS (SELECT 1 FROM sched o WHERE o.s_client = p.client_code
                  AND (o.concept_code IS NULL OR o.concept_code = p.concept) AND o.charge_code = s.charge_code)
