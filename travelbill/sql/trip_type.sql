-- One-way or return for each booking with a route; no exempt airports listed.
WITH pts AS (
    SELECT booking_id,
           list_filter(list_transform(string_split_regex(replace(route, '/ /', '/'), '[/-]'), lambda x: upper(trim(x))), lambda x: x <> '') AS p
    FROM bookings WHERE trim(coalesce(route, '')) <> ''
)
SELECT booking_id, CASE WHEN len(p) >= 2 AND p[1] = p[len(p)] THEN 'RT' ELSE 'OW' END AS trip, false AS exempt
FROM pts
