-- Item lines of trips with missing venues, names and prices taken from lines that agree.
WITH {trips_common}, l AS (
  SELECT i.*, t.venue_id AS receipt_venue FROM (SELECT DISTINCT ON (item_id) * FROM receipt_items) i JOIN trips t USING (receipt_id)),
names AS (
  SELECT venue_item_code, item_name AS common FROM l WHERE venue_item_code IS NOT NULL AND item_name IS NOT NULL GROUP BY venue_item_code, item_name
  QUALIFY row_number() OVER (PARTITION BY venue_item_code ORDER BY count(*) DESC, item_name) = 1),
f AS (
  SELECT l.*, coalesce(venue_id, max(venue_id) OVER (PARTITION BY receipt_id), receipt_venue) AS v, coalesce(item_name, common) AS n,
         coalesce(item_price, CASE WHEN venue_item_code IS NOT NULL THEN coalesce(
           last_value(item_price IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           first_value(item_price IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) END) AS p
  FROM l LEFT JOIN names USING (venue_item_code)
  WINDOW w AS (PARTITION BY venue_item_code ORDER BY date_added NULLS FIRST, item_id))
SELECT item_id, receipt_id, v AS venue_id, n AS item_name, p AS item_price,
       CAST((venue_id IS NULL AND v IS NOT NULL)::INT + (item_name IS NULL AND n IS NOT NULL)::INT + (item_price IS NULL AND p IS NOT NULL)::INT AS INTEGER) AS n_filled
FROM f
