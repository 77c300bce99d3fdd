-- Latest receipts in the Sunday-start week holding 2023-06-14.
WITH {trips_common}, s AS (SELECT DATE '2023-06-14' - CAST(dayofweek(DATE '2023-06-14') AS INTEGER) AS sun)
SELECT receipt_id, household_id, venue_id, total_nbr_of_items, total_price, receipt_date, receipt_time,
       CAST(year(sun) * 100 + floor((dayofyear(sun) - 1) / 7) + 1 AS INTEGER) AS sunday_week
FROM latest, s WHERE receipt_date BETWEEN sun AND sun + 6
