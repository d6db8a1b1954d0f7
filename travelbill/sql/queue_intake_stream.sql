-- One pending entry per queued booking that exists: first arrival, its file and branch, and the number of queue rows.
SELECT q.booking_id,
       min(q.queued_at) AS first_queued_at,
       arg_min_null(q.file_name, (q.queued_at, q.file_name IS NULL, q.file_name, q.branch)) AS file_name,
       arg_min_null(q.branch, (q.queued_at, q.file_name IS NULL, q.file_name, q.branch)) AS branch,
       count(*) AS entries
FROM booking_queue q
WHERE q.booking_id IN (SELECT booking_id FROM bookings)
GROUP BY q.booking_id
