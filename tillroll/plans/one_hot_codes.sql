-- One flag per trip, column and observed value.
WITH {trips_common}, u AS (
  SELECT receipt_id, 'venue' AS "column", venue AS v FROM trip_features
  UNION ALL SELECT receipt_id, 'payment_type', payment_type FROM trip_features
  UNION ALL SELECT receipt_id, 'card_source', card_source FROM trip_features),
vals AS (SELECT DISTINCT "column", v AS value FROM u WHERE v IS NOT NULL)
SELECT u.receipt_id, u."column", vals.value, CAST(coalesce(u.v = vals.value, false) AS INTEGER) AS flag
FROM u JOIN vals USING ("column")
