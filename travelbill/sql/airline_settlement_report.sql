-- Owed per airline and month; every foreign amount looks up its own day's rate.
WITH sold AS (
    SELECT upper(trim(t.airline)) AS airline, upper(trim(t.currency)) AS code, b.booked_at,
           t.fare_cash + t.vat_cash + t.other_cash AS cash,
           t.fare_card + t.vat_card + t.other_card AS card, t.commission
    FROM air_tickets t LEFT JOIN bookings b USING (booking_id)
    WHERE t.void IS NOT TRUE
), valued AS (
    SELECT *, CASE WHEN code = 'COP' THEN 1 ELSE (
        SELECT r.rate FROM fx_rates r
        WHERE upper(trim(r.currency)) = code AND r.rate <> 0 AND r.day <= CAST(booked_at AS DATE)
        ORDER BY r.day DESC, r.rate_id DESC LIMIT 1) END AS rate
    FROM sold
), local AS (
    SELECT airline, strftime(booked_at, '%Y-%m') AS month, rate,
           CASE WHEN code = 'COP' THEN cash ELSE round(CAST(cash AS DECIMAL(18, 4)) * CAST(rate AS DECIMAL(18, 4)), 2) END AS cash,
           CASE WHEN code = 'COP' THEN card ELSE round(CAST(card AS DECIMAL(18, 4)) * CAST(rate AS DECIMAL(18, 4)), 2) END AS card,
           CASE WHEN code = 'COP' THEN commission
                ELSE round(CAST(commission AS DECIMAL(18, 4)) * CAST(rate AS DECIMAL(18, 4)), 2) END AS commission
    FROM valued
)
SELECT airline, month, count(*) AS tickets, count(*) FILTER (rate IS NULL) AS unvalued,
       coalesce(sum(cash), 0) AS cash, coalesce(sum(card), 0) AS card, coalesce(sum(commission), 0) AS commission,
       coalesce(sum(cash), 0) - coalesce(sum(commission), 0) AS remittance
FROM local GROUP BY airline, month
