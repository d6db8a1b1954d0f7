-- Each client's own discount lines for a concept of its services or for all concepts.
WITH pairs AS (
    SELECT DISTINCT
           CASE WHEN upper(trim(s.concept)) IN ('', '0') THEN NULL ELSE upper(trim(s.concept)) END AS concept,
           CASE WHEN upper(trim(b.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(b.client_code)) END AS client_code
    FROM booking_services s LEFT JOIN bookings b ON b.booking_id = s.booking_id
    WHERE upper(trim(s.concept)) NOT IN ('', '0')
)
SELECT p.concept, p.client_code, s.schedule_id,
       CASE WHEN upper(trim(s.charge_code)) IN ('', '0') THEN NULL ELSE upper(trim(s.charge_code)) END AS charge_code,
       999 AS charge_order, CAST(s.default_amount AS DECIMAL(19,4)) AS default_amount, CAST(s.rate AS DECIMAL(8,4)) AS rate,
       coalesce(s.rate > 0, false) AS calculate
FROM pairs p JOIN charge_schedule s ON upper(trim(s.client_code)) = p.client_code
WHERE s.concept_code IS NULL OR upper(trim(s.concept_code)) IN ('', '0') OR upper(trim(s.concept_code)) = p.concept
