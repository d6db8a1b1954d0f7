-- Parameter rows in force: all stored ones, and defaults where a run parameter has no row.
SELECT setting_id, trim(value) AS value, false AS is_default FROM settings
UNION ALL
SELECT d.id, d.value, true
FROM (VALUES (900, 'S'), (901, '5'), (902, ''), (903, '')) d(id, value)
WHERE d.id NOT IN (SELECT setting_id FROM settings)
