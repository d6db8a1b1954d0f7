-- Every (ticket, rule) whose attributes match the ticket; open attributes match anything.
WITH t AS (
    SELECT a.ticket_id, CAST(b.nationality AS VARCHAR) AS concept, b.nationality,
           CASE WHEN upper(trim(b.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(b.client_code)) END AS client,
           CASE WHEN upper(trim(a.airline)) IN ('', '0') THEN NULL ELSE upper(trim(a.airline)) END AS airline,
           CASE WHEN upper(trim(b.tour_code)) IN ('', '0') THEN NULL ELSE upper(trim(b.tour_code)) END AS tour,
           CASE WHEN upper(trim(a.pay1_card_code)) NOT IN ('', '0') THEN 'TC' ELSE 'EFE' END AS method,
           CASE WHEN upper(trim(a.currency)) IN ('', '0') THEN NULL ELSE upper(trim(a.currency)) END AS currency
    FROM air_tickets a LEFT JOIN bookings b ON b.booking_id = a.booking_id
), r AS (
    SELECT rule_id, trim(concept_id) AS concept, nationality,
           CASE WHEN upper(trim(client_code)) IN ('', '0') THEN NULL ELSE upper(trim(client_code)) END AS client,
           CASE WHEN upper(trim(service_type)) IN ('', '0') THEN NULL ELSE upper(trim(service_type)) END AS service_type,
           CASE WHEN upper(trim(airline)) IN ('', '0') THEN NULL ELSE upper(trim(airline)) END AS airline,
           CASE WHEN upper(trim(tour_code)) IN ('', '0') THEN NULL ELSE upper(trim(tour_code)) END AS tour,
           CASE WHEN upper(trim(method)) IN ('', '0') THEN NULL ELSE upper(trim(method)) END AS method,
           CASE WHEN upper(trim(currency)) IN ('', '0') THEN NULL ELSE upper(trim(currency)) END AS currency
    FROM fee_rules
)
SELECT DISTINCT t.ticket_id, r.rule_id
FROM t JOIN r ON r.concept = t.concept
WHERE r.service_type IS NULL
  AND (r.nationality IN (0, 3) OR r.nationality = t.nationality)
  AND (r.client IS NULL OR r.client = t.client)
  AND (r.airline IS NULL OR r.airline = t.airline)
  AND (r.tour IS NULL OR r.tour = t.tour)
  AND (r.method IS NULL OR r.method = t.method)
  AND (r.currency IS NULL OR r.currency = t.currency)
