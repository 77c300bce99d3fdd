-- Trip features of all rows against those of rows loaded before July 2022.
WITH early_receipts AS (SELECT * FROM receipts WHERE date_added < TIMESTAMP '2022-07-01'),
early_payments AS (SELECT * FROM payments WHERE date_added < TIMESTAMP '2022-07-01'),
old AS (WITH receipts AS (SELECT * FROM early_receipts), payments AS (SELECT * FROM early_payments), {trips_common} SELECT * FROM trip_features),
new AS (WITH {trips_common} SELECT * FROM trip_features)
SELECT coalesce(n.receipt_id, o.receipt_id) AS receipt_id,
       CASE WHEN o.receipt_id IS NULL THEN 'insert' WHEN n.receipt_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       n.household_id, n.receipt_date, n.week, n.venue, n.payment_type, n.card_source, n.week_day_name, n.part_of_day, n.total_nbr_of_items,
       n.date_diff, n.hour, n.nbr_trips_per_wk, n.nbr_items_per_wk, n.trips_lt_5, n.total_price, n.expenditure_per_wk, n.nbr_items_wk_perc,
       n.total_exp_wk_perc, n.avg_exp_item_per_wk
FROM new n FULL JOIN old o ON n.receipt_id = o.receipt_id WHERE n IS DISTINCT FROM o
