-- Legs of each booking's route text.
WITH pts AS (
    SELECT booking_id,
           list_filter(list_transform(string_split_regex(replace(route, '/ /', '/'), '[/-]'), lambda x: upper(trim(x))), lambda x: x <> '') AS p
    FROM bookings WHERE trim(coalesce(route, '')) <> ''
)
SELECT booking_id, CAST(i AS INTEGER) AS leg, p[i] AS origin, p[i + 1] AS destination
FROM pts, range(1, len(p)) r(i)
