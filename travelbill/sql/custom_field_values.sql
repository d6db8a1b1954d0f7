-- Remark fields of each booking's raw text: value after the marker on the last matching line.
WITH lines AS (
    SELECT booking_id, string_split(raw_text, chr(13) || chr(10)) AS l FROM bookings
), specs(field, prefix, marker) AS (
    VALUES ('cost_center', 'RM', 'CC-'), ('purchase_order', 'RM', 'PO-'), ('reason', 'RM', 'MOTIVO-')
), matched AS (
    SELECT booking_id, field, marker,
           list_filter(l, lambda x: starts_with(x, prefix) AND contains(x, marker)) AS m
    FROM lines, specs
), v AS (
    SELECT booking_id, field, rtrim(substr(m[-1], strpos(m[-1], marker) + length(marker))) AS value
    FROM matched WHERE len(m) > 0
)
SELECT booking_id, field, value FROM v WHERE value IS NOT NULL AND trim(value) <> ''
