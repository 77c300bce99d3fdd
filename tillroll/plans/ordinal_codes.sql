-- Fixed codes, exact spelling.
WITH {trips_common}
SELECT receipt_id,
  CAST(CASE part_of_day WHEN 'Early' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 WHEN 'Late_night' THEN 4 END AS INTEGER) AS part_of_day_code,
  CAST(CASE payment_type WHEN 'Card' THEN 0 WHEN 'Cash' THEN 1 WHEN 'Plan' THEN 2 END AS INTEGER) AS payment_type_code,
  CAST(CASE card_source WHEN 'Contactless' THEN 0 WHEN 'Pin' THEN 1 WHEN '0' THEN 2 WHEN 'DD' THEN 3 WHEN 'DB' THEN 4 WHEN 'Plan' THEN 5 WHEN 'Transfer' THEN 6 END AS INTEGER) AS card_source_code
FROM trip_features
