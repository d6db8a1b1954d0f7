-- Administrative fee of billable tickets of clients with their own tariff (no agency-wide prices).
WITH queued AS (
    SELECT * FROM bookings WHERE booking_id IN (SELECT booking_id FROM booking_queue)
), blocked AS (
    SELECT upper(trim(client_code)) AS k FROM client_accounts WHERE opted_out
), bt AS (
    SELECT t.ticket_id, t.booking_id, coalesce(t.fare, 0) AS fare0, q.nationality,
           CASE WHEN upper(trim(q.client_code)) IN ('', '0') THEN NULL ELSE upper(trim(q.client_code)) END AS client
    FROM air_tickets t JOIN queued q ON t.booking_id = q.booking_id
    WHERE NOT coalesce(t.used, false) AND NOT coalesce(t.void, false)
      AND q.booking_id IN (SELECT booking_id FROM flight_segments)
      AND (q.client_code IS NULL OR upper(trim(q.client_code)) NOT IN (SELECT k FROM blocked))
), rt AS (
    SELECT booking_id,
           coalesce(arg_min(upper(trim(origin)), (seq, departs_at)) = arg_max(upper(trim(destination)), (seq, departs_at)), false) AS is_rt
    FROM flight_segments GROUP BY 1
), banded AS (
    SELECT bt.*, CASE WHEN bt.nationality = 1 THEN CASE WHEN coalesce(rt.is_rt, false) THEN 'rt' ELSE 'ow' END
                      WHEN fare0 <= 300 THEN 'b300' WHEN fare0 <= 500 THEN 'b500' WHEN fare0 <= 800 THEN 'b800'
                      ELSE 'above' END AS band
    FROM bt LEFT JOIN rt ON rt.booking_id = bt.booking_id
), priced AS (
    SELECT b.ticket_id, b.band,
           CASE b.band WHEN 'ow' THEN c.dom_oneway_price WHEN 'rt' THEN c.dom_return_price WHEN 'b300' THEN c.intl_300_price
                       WHEN 'b500' THEN c.intl_500_price WHEN 'b800' THEN c.intl_800_price ELSE c.intl_above_price END AS price
    FROM banded b JOIN client_accounts c ON upper(trim(c.client_code)) = b.client
    WHERE coalesce(c.dom_oneway_price, c.dom_return_price, c.intl_300_price, c.intl_500_price, c.intl_800_price, c.intl_above_price) IS NOT NULL
)
SELECT ticket_id, band, CAST(price AS DECIMAL(19,4)) AS price FROM priced WHERE price > 0
