-- Weight of evidence per text value (null included) against the label.
WITH {trips_common}, u AS (
  SELECT 'venue' AS "column", venue AS value, trips_lt_5 AS y FROM trip_features
  UNION ALL SELECT 'payment_type', payment_type, trips_lt_5 FROM trip_features
  UNION ALL SELECT 'card_source', card_source, trips_lt_5 FROM trip_features
  UNION ALL SELECT 'week_day_name', week_day_name, trips_lt_5 FROM trip_features
  UNION ALL SELECT 'part_of_day', part_of_day, trips_lt_5 FROM trip_features),
t AS (SELECT count(*) FILTER (WHERE trips_lt_5 = 1) AS P, count(*) FILTER (WHERE trips_lt_5 = 0) AS Q FROM trip_features),
c AS (SELECT "column", value, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives
      FROM u GROUP BY ALL)
SELECT "column", value, positives, negatives,
  CASE WHEN positives + negatives <= 1 THEN 0.0
       ELSE ln(((positives + 1) / (P + 2)) / ((negatives + 1) / (Q + 2))) END AS woe
FROM c, t
