-- Item lines with every category their name or venue matches.
WITH {trips_common}, l AS (SELECT DISTINCT item_id, receipt_id, item_name FROM receipt_items),
lv AS (SELECT l.*, r.venue_id, v.venue FROM l LEFT JOIN latest r USING (receipt_id) LEFT JOIN venue_details v USING (venue_id))
SELECT lv.item_id, lv.receipt_id, c.category
FROM lv CROSS JOIN category_rules c
WHERE coalesce(len(list_filter(c.include, lambda x: contains(lower(lv.item_name), x))) > 0
               AND len(list_filter(c.exclude, lambda x: contains(lower(lv.item_name), x))) = 0, false)
   OR coalesce(list_contains(c.venue_ids, lv.venue_id), false)
   OR coalesce(list_contains(c.exact_names, lv.venue), false)
