-- Trips in (2023-12-13, 2023-12-20] at item-line grain.
WITH {trips_common}, l AS (SELECT DISTINCT item_id, receipt_id, item_name, item_price FROM receipt_items)
SELECT t.household_id, t.receipt_id, t.receipt_date, v.venue, t.total_nbr_of_items, t.total_price,
       l.item_id, l.item_name, l.item_price
FROM trips t LEFT JOIN venue_details v USING (venue_id) LEFT JOIN l USING (receipt_id)
WHERE t.receipt_date > DATE '2023-12-20' - 7 AND t.receipt_date <= DATE '2023-12-20'
