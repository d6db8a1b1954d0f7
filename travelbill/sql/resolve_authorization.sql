-- Numbering authorisation governing each office.
WITH o AS (
    SELECT *, trim(coalesce(auth_number, '')) <> '' AND trim(coalesce(auth_text, '')) <> ''
              AND coalesce(auth_first_no, 0) <> 0 AND coalesce(auth_last_no, 0) <> 0 AS complete
    FROM offices
), c AS (
    SELECT o.office_id,
           CASE WHEN lower(trim(o.level)) = 'implant' AND f.office_id IS NOT NULL
                     THEN CASE WHEN f.complete THEN f.office_id ELSE o.branch_id END
                WHEN lower(trim(o.level)) = 'implant' AND o.complete THEN o.office_id
                WHEN f.office_id IS NOT NULL AND f.complete THEN f.office_id
                WHEN lower(trim(o.level)) = 'implant' THEN o.branch_id
                ELSE o.office_id END AS chosen
    FROM o LEFT JOIN o f ON f.office_id = o.fulfilment_office_id
)
SELECT c.office_id,
       CASE WHEN a.complete THEN a.office_id END AS auth_office_id,
       CASE WHEN a.complete THEN a.auth_number END AS auth_number,
       CASE WHEN a.complete THEN a.auth_first_no END AS auth_first_no,
       CASE WHEN a.complete THEN a.auth_last_no END AS auth_last_no
FROM c LEFT JOIN o a ON a.office_id = c.chosen
