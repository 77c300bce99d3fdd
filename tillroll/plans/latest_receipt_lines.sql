-- Lines of each household's trip with the greatest receipt id.
WITH {trips_common}, last AS (SELECT household_id, max(receipt_id) AS receipt_id FROM trips GROUP BY ALL),
l AS (SELECT DISTINCT item_id, receipt_id, item_name, item_price FROM receipt_items)
SELECT last.household_id, last.receipt_id, l.item_id, l.item_name, l.item_price
FROM last LEFT JOIN l USING (receipt_id)
