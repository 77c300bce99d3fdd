-- Weekly trip counts and threshold labels.
WITH {trips_common}
SELECT household_id, week, count(*) AS trips,
       CAST(count(*) < 4 AS INTEGER) AS trips_lt_4,
       CAST(count(*) < 5 AS INTEGER) AS trips_lt_5,
       CAST(count(*) < 6 AS INTEGER) AS trips_lt_6
FROM base GROUP BY household_id, week
