-- Cash and card parts of each ticket's airport tax, fuel and other taxes.
WITH t AS (
    SELECT ticket_id, coalesce(fare, 0) AS f, coalesce(fare_cash, 0) AS fc, coalesce(vat_cash, 0) AS vc,
           coalesce(airport_tax, 0) AS at0, coalesce(fuel, 0) AS fu0, coalesce(other_tax, 0) AS ot0
    FROM air_tickets
), c AS (
    SELECT ticket_id, at0, fu0, ot0,
           CAST(CASE WHEN f > 0 THEN round(CAST(at0 AS DECIMAL(38,10)) * fc / f, 4) WHEN vc > 0 THEN at0 ELSE 0 END AS DECIMAL(19,4)) AS atc,
           CAST(CASE WHEN f > 0 THEN round(CAST(fu0 AS DECIMAL(38,10)) * fc / f, 4) WHEN vc > 0 THEN fu0 ELSE 0 END AS DECIMAL(19,4)) AS fuc,
           CAST(CASE WHEN f > 0 THEN round(CAST(ot0 AS DECIMAL(38,10)) * fc / f, 4) WHEN vc > 0 THEN ot0 ELSE 0 END AS DECIMAL(19,4)) AS otc
    FROM t
)
SELECT ticket_id, atc AS airport_tax_cash, CAST(at0 - atc AS DECIMAL(19,4)) AS airport_tax_card,
       fuc AS fuel_cash, CAST(fu0 - fuc AS DECIMAL(19,4)) AS fuel_card,
       otc AS other_cash, CAST(ot0 - otc AS DECIMAL(19,4)) AS other_card
FROM c
