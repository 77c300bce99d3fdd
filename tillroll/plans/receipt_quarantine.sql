-- Rows failing validation, one per reason.
WITH {trips_common}, ids AS (SELECT DISTINCT receipt_id FROM receipts),
l AS (SELECT DISTINCT item_id, receipt_id, item_name, item_price FROM receipt_items),
p AS (SELECT DISTINCT payment_id, receipt_id, payment_type FROM payments)
SELECT 'receipts' AS source_table, receipt_id AS row_id, 'null_total' AS reason FROM latest WHERE total_price IS NULL
UNION ALL SELECT 'receipts', receipt_id, 'null_venue' FROM latest WHERE venue_id IS NULL
UNION ALL SELECT 'receipts', receipt_id, 'unknown_venue' FROM latest
  WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venue_details)
UNION ALL SELECT 'receipt_items', item_id, 'orphan_line' FROM l WHERE receipt_id NOT IN (SELECT receipt_id FROM ids)
UNION ALL SELECT 'receipt_items', item_id, 'null_name' FROM l WHERE item_name IS NULL
UNION ALL SELECT 'receipt_items', item_id, 'null_price' FROM l WHERE item_price IS NULL
UNION ALL SELECT 'payments', payment_id, 'orphan_payment' FROM p WHERE receipt_id NOT IN (SELECT receipt_id FROM ids)
UNION ALL SELECT 'payments', payment_id, 'bad_payment_type' FROM p
  WHERE payment_type IS NULL OR lower(trim(payment_type)) NOT IN ('card', 'cash', 'plan')
