-- Logged scores with their basket's latest header.
WITH s AS (SELECT DISTINCT * FROM model_scores),
b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1)
SELECT s.score_id, s.basket_id, s.cohort, s.probability, s.trips_lt_5, b.household_id, b.venue_id,
       b.total_nbr_of_items, b.total_price, b.receipt_date
FROM s LEFT JOIN b USING (basket_id)
