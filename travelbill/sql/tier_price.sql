-- Tier price of every tiered rule line for every ticket fare.
WITH l AS (SELECT line_id, tiers FROM fee_rules WHERE lower(trim(price_kind)) = 'tiered'),
     t AS (SELECT ticket_id, coalesce(fare, 0) AS fare0 FROM air_tickets)
SELECT t.ticket_id, l.line_id,
       CAST(coalesce((SELECT arg_min(x.amount, x.low) FROM (SELECT unnest(l.tiers, recursive := true)) x
                      WHERE x.low <= t.fare0 AND t.fare0 < x.high), 0) AS DECIMAL(19,4)) AS price
FROM t, l
