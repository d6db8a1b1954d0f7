-- Agent credited on each booking: branch's fixed agent, seller when the branch credits sellers, else the booking's agent.
WITH branches AS (
    SELECT upper(trim(code)) AS code,
           CASE WHEN upper(trim(fixed_agent)) IN ('', '0') THEN NULL ELSE upper(trim(fixed_agent)) END AS fixed_agent,
           coalesce(use_seller, false) AS use_seller
    FROM offices WHERE lower(trim(level)) = 'branch'
)
SELECT b.booking_id,
       coalesce(br.fixed_agent,
                CASE WHEN br.use_seller THEN CASE WHEN upper(trim(b.seller)) IN ('', '0') THEN NULL ELSE upper(trim(b.seller)) END END,
                CASE WHEN upper(trim(b.agent)) IN ('', '0') THEN NULL ELSE upper(trim(b.agent)) END) AS agent
FROM bookings b LEFT JOIN branches br ON br.code = upper(trim(b.branch))
