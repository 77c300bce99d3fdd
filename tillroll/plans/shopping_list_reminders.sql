-- Products due again by the household's own habit that its planned list lacks.
WITH {shopping_common}, days AS (
  SELECT l.basket_id, b.product, l.household_id, l.receipt_date AS d, count(DISTINCT b.receipt_date) AS buying_days,
         min(b.receipt_date) AS first_bought, max(b.receipt_date) AS last_bought
  FROM lists l JOIN bought b ON b.household_id = l.household_id AND b.receipt_date < l.receipt_date
  WHERE b.item_price > 0 AND b.product IS NOT NULL GROUP BY ALL),
due AS (SELECT *, (last_bought - first_bought) / (buying_days - 1) AS usual_gap, CAST(d - last_bought AS INTEGER) AS days_since FROM days WHERE buying_days > 1)
SELECT basket_id, product, household_id, buying_days, last_bought, usual_gap, days_since FROM due
WHERE days_since >= usual_gap AND days_since < 2 * usual_gap
  AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.basket_id = due.basket_id AND e.product = due.product)
