-- Baskets appended as new receipts under one fresh id.
WITH b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
m AS (SELECT max(receipt_id) + 1 AS new_receipt_id FROM receipts),
e AS (SELECT basket_id, unnest(range(1, len(items) + 1)) AS position, unnest(items) AS entry
      FROM b WHERE len(items) > 0),
rows AS (SELECT b.*, CAST(e.position AS INTEGER) AS position, e.entry.name AS name, e.entry.price AS price
         FROM b JOIN e USING (basket_id)
         UNION ALL SELECT b.*, NULL, NULL, NULL FROM b WHERE items IS NULL OR len(items) = 0)
SELECT basket_id, household_id, CAST(m.new_receipt_id AS BIGINT) AS new_receipt_id, venue_id, total_nbr_of_items,
       total_price, receipt_date, payment_type, card_source, position, name, price
FROM rows, m
