-- The upserted table: each receipt's latest version.
WITH {trips_common}
SELECT receipt_id, household_id, receipt_nbr, venue_id, total_nbr_of_items, total_price, receipt_date,
       receipt_time, date_added::TIMESTAMP AS date_added
FROM latest
