-- Each planned list at every venue, by the latest prices paid there before its day.
WITH {shopping_common}, daily AS (
  SELECT product, venue_id, receipt_date AS day, arg_max(item_price, item_id) AS price FROM bought
  WHERE item_price > 0 AND product IS NOT NULL AND venue_id IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT e.basket_id, e.pos, d.venue_id, arg_max(d.price, d.day) AS price
  FROM (SELECT *, row_number() OVER () AS pos FROM entries) e JOIN daily d ON d.product = e.product AND d.day < e.receipt_date GROUP BY ALL),
sums AS (SELECT basket_id, venue_id, count(*) AS priced, sum(price) AS estimate FROM priced GROUP BY ALL)
SELECT b.basket_id, s.venue_id, v.venue, CAST(coalesce(len(b.items), 0) AS INTEGER) AS entries, CAST(coalesce(priced, 0) AS INTEGER) AS priced,
       CAST(coalesce(estimate, 0) AS DECIMAL(28,2)) AS estimate,
       CAST(row_number() OVER (PARTITION BY b.basket_id ORDER BY priced DESC, estimate, s.venue_id) AS INTEGER) AS rank
FROM lists b LEFT JOIN sums s USING (basket_id) LEFT JOIN venue_details v ON v.venue_id = s.venue_id
