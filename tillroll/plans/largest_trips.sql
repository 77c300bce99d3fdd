-- Three most expensive trips per household.
WITH {trips_common}, r AS (
  SELECT household_id, row_number() OVER (PARTITION BY household_id ORDER BY total_price DESC, receipt_id) AS rank,
         receipt_id, receipt_date, total_price FROM trips)
SELECT household_id, CAST(rank AS INTEGER) AS rank, receipt_id, receipt_date, total_price FROM r WHERE rank <= 3
