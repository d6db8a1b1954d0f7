-- Fee card numbers masked to their last four characters.
SELECT ticket_id,
       coalesce(CASE WHEN length(trim(fee_card_number)) > 5 THEN right(trim(fee_card_number), 4) ELSE fee_card_number END, '') AS masked
FROM air_tickets
