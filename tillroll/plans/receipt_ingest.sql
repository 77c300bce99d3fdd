-- Latest receipt versions with version, line and payment counts and validity.
WITH d AS (SELECT DISTINCT * FROM receipts),
v AS (SELECT *, count(*) OVER (PARTITION BY receipt_id) AS n_versions,
             row_number() OVER (PARTITION BY receipt_id ORDER BY date_added DESC) AS rn FROM d),
l AS (SELECT receipt_id, count(*) AS n_lines, coalesce(sum(item_price), 0)::DECIMAL(28,2) AS lines_total
      FROM (SELECT DISTINCT item_id, receipt_id, item_price FROM receipt_items) GROUP BY receipt_id),
p AS (SELECT receipt_id, count(*) AS n_payments FROM (SELECT DISTINCT payment_id, receipt_id FROM payments) GROUP BY receipt_id)
SELECT v.receipt_id, v.household_id, v.venue_id, v.total_nbr_of_items, v.total_price, v.receipt_date, v.receipt_time,
       v.date_added, CAST(v.n_versions AS INTEGER) AS n_versions, coalesce(l.n_lines, 0) AS n_lines,
       coalesce(l.lines_total, 0)::DECIMAL(28,2) AS lines_total, coalesce(p.n_payments, 0) AS n_payments,
       v.total_price IS NOT NULL AND v.venue_id IS NOT NULL AND v.venue_id IN (SELECT venue_id FROM venue_details) AS valid
FROM v LEFT JOIN l USING (receipt_id) LEFT JOIN p USING (receipt_id) WHERE v.rn = 1
