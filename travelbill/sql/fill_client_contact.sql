-- Booking contact fields, blank ones filled from the client master, else ''.
WITH master AS (
    SELECT upper(trim(client_code)) AS code, arg_min(name, client_code) AS name, arg_min(address, client_code) AS address,
           arg_min(city, client_code) AS city, arg_min(phone, client_code) AS phone, arg_min(email, client_code) AS email
    FROM client_accounts WHERE upper(trim(client_code)) NOT IN ('', '0') GROUP BY 1
)
SELECT b.booking_id,
       CASE WHEN trim(b.client_name) <> '' THEN b.client_name ELSE coalesce(m.name, '') END AS client_name,
       CASE WHEN trim(b.address) <> '' THEN b.address ELSE coalesce(m.address, '') END AS address,
       CASE WHEN trim(b.city) <> '' THEN b.city ELSE coalesce(m.city, '') END AS city,
       CASE WHEN trim(b.phone) <> '' THEN b.phone ELSE coalesce(m.phone, '') END AS phone,
       CASE WHEN trim(b.email) <> '' THEN b.email ELSE coalesce(m.email, '') END AS email
FROM bookings b LEFT JOIN master m ON m.code = upper(trim(b.client_code))
