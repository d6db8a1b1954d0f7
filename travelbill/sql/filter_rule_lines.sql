-- Active rule lines that apply to each matched ticket by branch, implant and tri-states.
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
), matches AS (
    SELECT DISTINCT t.ticket_id, r.rule_id
    FROM t JOIN r ON r.concept = t.concept
    WHERE r.service_type IS NULL
      AND (r.nationality IN (0, 3) OR r.nationality = t.nationality)
      AND (r.client IS NULL OR r.client = t.client)
      AND (r.airline IS NULL OR r.airline = t.airline)
      AND (r.tour IS NULL OR r.tour = t.tour)
      AND (r.method IS NULL OR r.method = t.method)
      AND (r.currency IS NULL OR r.currency = t.currency)
)
, facts AS (
    SELECT a.ticket_id,
           coalesce(upper(trim(a.reissued_number)) NOT IN ('', '0'), false) AS reissued,
           coalesce(upper(trim(a.doc_type)) = 'EMD', false) AS emd,
           false AS exempt,
           coalesce(len(p) >= 2 AND p[1] = p[len(p)], false) AS rt,
           CASE WHEN upper(trim(b.branch)) IN ('', '0') THEN NULL ELSE upper(trim(b.branch)) END AS branch,
           CASE WHEN upper(trim(b.implant)) IN ('', '0') THEN NULL ELSE upper(trim(b.implant)) END AS implant,
           coalesce(a.fare, 0) AS fare0, coalesce(a.vat, 0) AS vat0, coalesce(a.other_tax, 0) AS other0,
           coalesce(a.commission, 0) AS commission0
    FROM air_tickets a LEFT JOIN bookings b ON b.booking_id = a.booking_id,
    LATERAL (SELECT list_filter(list_transform(string_split_regex(replace(b.route, '/ /', '/'), '[/-]'),
                                lambda x: upper(trim(x))), lambda x: x <> '') AS p)
), applicable AS (
    SELECT m.ticket_id, l.rule_id, l.line_id
    FROM matches m JOIN facts f ON f.ticket_id = m.ticket_id JOIN fee_rules l ON l.rule_id = m.rule_id
    WHERE coalesce(l.active, false)
      AND (CASE WHEN upper(trim(l.branch)) IN ('', '0') THEN NULL ELSE upper(trim(l.branch)) END IS NULL
           OR upper(trim(l.branch)) = f.branch)
      AND (CASE WHEN upper(trim(l.implant)) IN ('', '0') THEN NULL ELSE upper(trim(l.implant)) END IS NULL
           OR upper(trim(l.implant)) = f.implant)
      AND coalesce(CASE l.reissued WHEN 1 THEN f.reissued WHEN 2 THEN NOT f.reissued ELSE true END, false)
      AND coalesce(CASE l.emd WHEN 1 THEN f.emd WHEN 2 THEN NOT f.emd ELSE true END, false)
      AND coalesce(CASE l.exempt_route WHEN 1 THEN f.exempt WHEN 2 THEN NOT f.exempt ELSE true END, false)
      AND coalesce(CASE l.trip_type WHEN 1 THEN f.rt WHEN 2 THEN NOT f.rt ELSE true END, false)
)
SELECT ticket_id, rule_id, line_id FROM applicable
