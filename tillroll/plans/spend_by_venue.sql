-- Spend and trips per household and venue, ranked.
WITH {trips_common}, g AS (
  SELECT household_id, venue_id, count(*) AS trips, sum(total_price) AS spend FROM trips GROUP BY ALL)
SELECT g.household_id, g.venue_id, v.venue, g.trips, g.spend,
       CAST(rank() OVER (PARTITION BY g.household_id ORDER BY g.spend DESC) AS INTEGER) AS rank
FROM g LEFT JOIN venue_details v USING (venue_id)
