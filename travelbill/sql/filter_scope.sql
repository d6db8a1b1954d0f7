-- Queue rows kept by an empty branch and implant scope: all of them.
SELECT booking_id, branch, implant, file_name, queued_at FROM booking_queue
