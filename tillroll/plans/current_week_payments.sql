-- Payments of receipts in the Sunday-start week holding 2023-06-14.
WITH {trips_common}, s AS (SELECT DATE '2023-06-14' - CAST(dayofweek(DATE '2023-06-14') AS INTEGER) AS sun),
r AS (SELECT receipt_id, household_id FROM latest, s WHERE receipt_date BETWEEN sun AND sun + 6),
p AS (SELECT DISTINCT payment_id, receipt_id, payment_type, card_source FROM payments)
SELECT p.payment_id, p.receipt_id, r.household_id, p.payment_type, p.card_source FROM p JOIN r USING (receipt_id)
