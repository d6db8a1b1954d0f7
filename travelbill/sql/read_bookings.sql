-- Billable bookings with codes normalised; rows without booking time or locator are left out.
SELECT booking_id, upper(trim(pnr)) AS pnr, gds, booked_at,
       CASE WHEN upper(trim(client_code)) IN ('', '0') THEN NULL ELSE upper(trim(client_code)) END AS client_code,
       CASE WHEN upper(trim(branch)) IN ('', '0') THEN NULL ELSE upper(trim(branch)) END AS branch,
       CASE WHEN upper(trim(implant)) IN ('', '0') THEN NULL ELSE upper(trim(implant)) END AS implant,
       CASE WHEN upper(trim(agent)) IN ('', '0') THEN NULL ELSE upper(trim(agent)) END AS agent,
       CASE WHEN upper(trim(seller)) IN ('', '0') THEN NULL ELSE upper(trim(seller)) END AS seller,
       CASE WHEN upper(trim(office)) IN ('', '0') THEN NULL ELSE upper(trim(office)) END AS office,
       CASE WHEN upper(trim(issuing_office)) IN ('', '0') THEN NULL ELSE upper(trim(issuing_office)) END AS issuing_office,
       upper(trim(route)) AS route, nationality, fx_rate, is_quote
FROM bookings WHERE booked_at IS NOT NULL AND trim(coalesce(pnr, '')) <> ''
