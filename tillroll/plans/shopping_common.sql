-- Shared CTEs: products bought on trips, latest baskets and the products that their lists name.
{trips_common},
bought AS (
  SELECT i.item_id, i.item_price, t.receipt_id, t.household_id, t.venue_id, t.receipt_date,
         lower(trim(regexp_replace(i.item_name, '[\s\x{00a0}]+', ' ', 'g'))) AS product
  FROM (SELECT DISTINCT ON (item_id) * FROM receipt_items) i JOIN trips t USING (receipt_id)),
lists AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
entries AS (
  SELECT basket_id, household_id, receipt_date, lower(trim(regexp_replace(e.name, '[\s\x{00a0}]+', ' ', 'g'))) AS product
  FROM (SELECT basket_id, household_id, receipt_date, unnest(items) AS e FROM lists))
