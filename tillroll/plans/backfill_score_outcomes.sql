-- Logged scores with pending outcomes filled in where the basket's ISO week is over.
WITH latest AS (SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY date_added DESC) = 1),
trips AS (SELECT * FROM latest WHERE total_price > 0),
b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
x AS (SELECT s.*, CASE WHEN b.basket_id IS NOT NULL THEN
        (SELECT count(*) FROM trips t WHERE t.household_id = b.household_id
          AND date_trunc('week', t.receipt_date) = date_trunc('week', b.receipt_date)) END AS trips_in_wk,
        date_trunc('week', b.receipt_date) + INTERVAL 6 DAY <= (SELECT max(receipt_date) FROM trips) AS over
      FROM (SELECT DISTINCT * FROM model_scores) s LEFT JOIN b USING (basket_id))
SELECT score_id, basket_id, cohort, probability, trips_in_wk, trips_lt_5 AS logged,
  coalesce(trips_lt_5, CASE WHEN over THEN CAST(trips_in_wk < 5 AS INTEGER) END) AS trips_lt_5,
  CASE WHEN x.trips_lt_5 IS NOT NULL THEN 'logged' WHEN over THEN 'filled' ELSE 'pending' END AS status
FROM x
