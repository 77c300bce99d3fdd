-- Trips and spend by weekday and part of day with subtotals.
WITH {trips_common}
SELECT household_id, week_day_name, part_of_day,
       CAST(grouping(week_day_name) * 2 + grouping(part_of_day) AS INTEGER) AS level,
       count(*) AS trips, sum(total_price) AS spend
FROM trip_features
GROUP BY GROUPING SETS ((household_id, week_day_name, part_of_day), (household_id, week_day_name),
                        (household_id, part_of_day), (household_id))
