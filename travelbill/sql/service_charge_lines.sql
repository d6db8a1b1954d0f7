-- Charge lines of every service: its source lines, else fixed lines plus the charge schedule of its concept and client.
WITH s AS (
    SELECT s.service_id, coalesce(s.fare, 0) AS fare, coalesce(s.other_tax, 0) AS other_tax, coalesce(s.vat, 0) AS vat,
           coalesce(nullif(nullif(upper(trim(s.concept)), ''), '0'), CASE WHEN upper(trim(s.kind)) = 'SRV' THEN 'ASI' END) AS concept,
           nullif(nullif(upper(trim(b.client_code)), ''), '0') AS client
    FROM booking_services s LEFT JOIN bookings b ON b.booking_id = s.booking_id
), lacking AS (
    SELECT s.*, nullif(nullif(upper(trim(c.fiscal_category)), ''), '0') AS category
    FROM s LEFT JOIN client_accounts c ON upper(trim(c.client_code)) = s.client
    WHERE s.service_id NOT IN (SELECT service_id FROM source_charges WHERE service_id IS NOT NULL)
), sched AS (
    SELECT schedule_id, nullif(nullif(upper(trim(concept_code)), ''), '0') AS concept_code,
           nullif(nullif(upper(trim(client_code)), ''), '0') AS client_code,
           nullif(nullif(upper(trim(fiscal_category)), ''), '0') AS fiscal_category,
           nullif(nullif(upper(trim(charge_code)), ''), '0') AS charge_code, upper(trim(charge_type)) AS charge_type,
           nullif(nullif(upper(trim(tax_code)), ''), '0') AS tax_code, upper(trim(tax_type)) AS tax_type,
           coalesce(default_amount, 0) AS default_amount, coalesce(auto_calculate, false) AS auto, coalesce(rate, 0) AS rate
    FROM charge_schedule
), own AS (
    SELECT l.service_id, l.concept, c.* FROM lacking l JOIN sched c
      ON c.client_code = l.client AND (c.concept_code IS NULL OR c.concept_code = l.concept)
), by_category AS (
    SELECT l.service_id, c.* FROM lacking l JOIN sched c ON c.fiscal_category = l.category AND c.concept_code = l.concept
), general AS (
    SELECT l.service_id, c.* FROM lacking l JOIN sched c
      ON c.concept_code = l.concept AND c.client_code IS NULL AND c.fiscal_category IS NULL
    WHERE l.service_id NOT IN (SELECT service_id FROM by_category)
      AND (c.tax_code IS NOT NULL
           OR NOT EXISTS (SELECT 1 FROM own o WHERE o.service_id = l.service_id AND o.charge_code = c.charge_code))
), entries AS (
    SELECT * EXCLUDE (concept) FROM own UNION SELECT * FROM by_category UNION SELECT * FROM general
), charged AS (
    SELECT service_id, 'fixed' AS source, 0 AS line_ref, 'TAR' AS code, 'C' AS kind, fare AS amount FROM lacking
    UNION ALL SELECT service_id, 'fixed', 0, 'OTR', 'C', other_tax FROM lacking WHERE other_tax >= 0
    UNION ALL SELECT service_id, 'fixed', 0, 'IVA', 'I', vat FROM lacking WHERE vat >= 0
    UNION ALL
    SELECT service_id, 'schedule', schedule_id, charge_code, charge_type,
           CASE WHEN charge_type IN ('D', 'R') THEN -default_amount ELSE default_amount END
    FROM entries WHERE tax_code IS NULL AND charge_code NOT IN ('TAR', 'TUA', 'CMB', 'OTR', 'IVA')
), taxes AS (
    SELECT e.service_id, 'schedule' AS source, e.schedule_id AS line_ref, e.tax_code AS code, e.tax_type AS kind,
           CASE WHEN e.tax_type = 'I' AND e.auto THEN round(e.rate * 0.01 * coalesce(
               (SELECT sum(c.amount) FROM charged c WHERE c.service_id = e.service_id AND c.kind = 'C' AND c.code = e.charge_code), 0), 2)
           ELSE 0 END AS amount
    FROM entries e
    WHERE e.charge_code IS NOT NULL AND e.tax_code IS NOT NULL AND e.tax_code NOT IN ('TAR', 'TUA', 'CMB', 'OTR', 'IVA')
)
SELECT service_id, source, CAST(line_ref AS BIGINT) AS line_ref, code, kind, CAST(amount AS DECIMAL(19,4)) AS amount
FROM (SELECT * FROM charged UNION ALL SELECT * FROM taxes
      UNION ALL
      SELECT service_id, 'source', line_id, upper(trim(code)),
             CASE trim(line_type) WHEN '1' THEN 'C' WHEN '2' THEN 'D' WHEN '3' THEN 'I' WHEN '4' THEN 'R' END,
             CASE WHEN trim(line_type) IN ('2', '4') THEN -amount ELSE amount END
      FROM source_charges WHERE service_id IN (SELECT service_id FROM booking_services))
