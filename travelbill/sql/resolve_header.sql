-- Billing office, business unit and sale defaults of each booking.
WITH br AS (
    SELECT upper(trim(code)) AS code, office_id, nullif(trim(business_unit), '') AS bu FROM offices WHERE lower(trim(level)) = 'branch'
), im AS (
    SELECT upper(trim(code)) AS code, arg_min(office_id, office_id) AS office_id, arg_min(nullif(trim(business_unit), ''), office_id) AS bu
    FROM offices WHERE lower(trim(level)) = 'implant' GROUP BY 1
), b AS (
    SELECT booking_id, fx_rate,
           CASE WHEN upper(trim(branch)) IN (SELECT code FROM br) THEN upper(trim(branch)) ELSE 'OFP' END AS branch_code,
           CASE WHEN upper(trim(branch)) IN (SELECT code FROM br) THEN upper(trim(implant)) END AS implant_code
    FROM bookings
)
SELECT b.booking_id, br.office_id AS branch_id, im.office_id AS implant_id, coalesce(im.bu, br.bu) AS business_unit,
       '1' AS sale_type, CAST(CASE WHEN b.fx_rate IS NULL OR b.fx_rate = 0 THEN 1 ELSE b.fx_rate END AS DECIMAL(19,4)) AS fx_rate
FROM b LEFT JOIN br ON br.code = b.branch_code LEFT JOIN im ON im.code = b.implant_code
