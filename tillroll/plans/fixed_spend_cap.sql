-- Weekly spend capped at 200.
WITH {trips_common}
SELECT receipt_id, expenditure_per_wk,
       CAST(CASE WHEN expenditure_per_wk > 200 THEN 200 ELSE expenditure_per_wk END AS DECIMAL(28,2)) AS capped
FROM trip_features
