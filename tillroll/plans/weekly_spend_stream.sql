-- Household ISO-week totals over trips.
WITH {trips_common}
SELECT household_id, week, CAST(receipt_date - (isodow(receipt_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       count(*) AS trips, CAST(sum(total_nbr_of_items) AS BIGINT) AS items, CAST(sum(total_price) AS DECIMAL(28,2)) AS spend
FROM base GROUP BY household_id, week, week_start
