-- Trips by weekly trip count and label.
WITH {trips_common}
SELECT nbr_trips_per_wk, count(*) FILTER (WHERE trips_lt_5 = 0) AS label_0,
       count(*) FILTER (WHERE trips_lt_5 = 1) AS label_1
FROM trip_features GROUP BY nbr_trips_per_wk
