-- Chains followed one replacement at a time; one longer than the table is a circle.
WITH RECURSIVE chain AS (
    SELECT invoice_id, replaced_by AS at_id, 1 AS steps FROM issued_invoices WHERE replaced_by IS NOT NULL
    UNION ALL
    SELECT c.invoice_id, i.replaced_by, c.steps + 1
    FROM chain c JOIN issued_invoices i ON i.invoice_id = c.at_id
    WHERE i.replaced_by IS NOT NULL
      AND c.steps <= (SELECT count(*) FROM issued_invoices WHERE replaced_by IS NOT NULL)
), ends AS (
    SELECT c.invoice_id, c.at_id AS final_id, c.steps
    FROM chain c LEFT JOIN issued_invoices i ON i.invoice_id = c.at_id
    WHERE i.replaced_by IS NULL
)
SELECT r.invoice_id, e.final_id, CAST(e.steps AS BIGINT) AS steps, f.total AS final_total
FROM issued_invoices r
LEFT JOIN ends e USING (invoice_id)
LEFT JOIN issued_invoices f ON f.invoice_id = e.final_id
WHERE r.replaced_by IS NOT NULL
