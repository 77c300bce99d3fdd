-- Day gaps in fixed bins.
WITH {trips_common}
SELECT receipt_id, date_diff,
  CAST((date_diff > 0)::INT + (date_diff > 1)::INT + (date_diff > 2)::INT + (date_diff > 3)::INT + (date_diff > 4)::INT AS INTEGER) AS code
FROM trip_features
