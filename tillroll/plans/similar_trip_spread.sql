-- Trips compared with all trips of their household that share at least half of the categories.
WITH {trips_common}, l AS (SELECT DISTINCT ON (item_id) item_id, receipt_id, item_name FROM receipt_items),
tags AS (
  SELECT DISTINCT b.receipt_id, c.category FROM base b JOIN l USING (receipt_id) CROSS JOIN category_rules c
  WHERE coalesce(len(list_filter(c.include, lambda x: contains(lower(l.item_name), x))) > 0
                 AND len(list_filter(c.exclude, lambda x: contains(lower(l.item_name), x))) = 0, false)
     OR coalesce(list_contains(c.venue_ids, b.venue_id), false) OR coalesce(list_contains(c.exact_names, b.venue), false)),
sets AS (SELECT receipt_id, household_id, total_price, list(category) AS cats FROM trips JOIN tags USING (receipt_id) GROUP BY ALL),
near AS (
  SELECT a.receipt_id, count(*) AS n, avg(b.total_price::DOUBLE) AS m, stddev_pop(b.total_price::DOUBLE) AS s
  FROM sets a JOIN sets b ON a.household_id = b.household_id
   AND 3 * len(list_intersect(a.cats, b.cats)) >= len(a.cats) + len(b.cats) GROUP BY ALL)
SELECT t.receipt_id, t.household_id, t.total_price, coalesce(n - 1, 0) AS similar_trips, coalesce(m, t.total_price::DOUBLE) AS mean_spend,
       coalesce(s, 0) AS std_spend, t.total_price::DOUBLE - coalesce(m, t.total_price::DOUBLE) AS excess
FROM trips t LEFT JOIN near USING (receipt_id)
