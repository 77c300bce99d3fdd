-- Trips, items and spend per ISO week, month and year.
WITH {trips_common}, p AS (
  SELECT household_id, 'week' AS period_type, week AS period, total_nbr_of_items, total_price FROM base
  UNION ALL SELECT household_id, 'month', strftime(receipt_date, '%Y-%m'), total_nbr_of_items, total_price FROM base
  UNION ALL SELECT household_id, 'year', strftime(receipt_date, '%Y'), total_nbr_of_items, total_price FROM base)
SELECT household_id, period_type, period, count(*) AS trips, CAST(sum(total_nbr_of_items) AS BIGINT) AS items,
       sum(total_price) AS spend
FROM p GROUP BY ALL
