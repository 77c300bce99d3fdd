-- Per trip and category: count, spend, weekly totals and shares.
WITH {trips_common}, l AS (SELECT DISTINCT item_id, receipt_id, item_name, item_price FROM receipt_items),
tl AS (SELECT t.household_id, t.receipt_id, t.week, t.venue_id, t.venue, l.item_id, l.item_name, l.item_price
       FROM base t LEFT JOIN l USING (receipt_id)),
m AS (
  SELECT tl.household_id, tl.receipt_id, tl.week, c.category,
    count(*) FILTER (WHERE tl.item_id IS NOT NULL AND (
        coalesce(len(list_filter(c.include, lambda x: contains(lower(tl.item_name), x))) > 0
                 AND len(list_filter(c.exclude, lambda x: contains(lower(tl.item_name), x))) = 0, false)
        OR coalesce(list_contains(c.venue_ids, tl.venue_id), false)
        OR coalesce(list_contains(c.exact_names, tl.venue), false))) AS n,
    coalesce(sum(tl.item_price) FILTER (WHERE tl.item_id IS NOT NULL AND (
        coalesce(len(list_filter(c.include, lambda x: contains(lower(tl.item_name), x))) > 0
                 AND len(list_filter(c.exclude, lambda x: contains(lower(tl.item_name), x))) = 0, false)
        OR coalesce(list_contains(c.venue_ids, tl.venue_id), false)
        OR coalesce(list_contains(c.exact_names, tl.venue), false))), 0)::DECIMAL(28,2) AS spend
  FROM tl CROSS JOIN category_rules c GROUP BY ALL),
w AS (SELECT *, sum(n) OVER k AS wk_count, sum(spend) OVER k AS s_wk FROM m
      WINDOW k AS (PARTITION BY household_id, week, category))
SELECT household_id, receipt_id, week, category, n, spend, CAST(wk_count AS BIGINT) AS wk_count,
  CASE WHEN wk_count = 0 THEN 0.0 ELSE n / wk_count END AS wk_count_share,
  CAST(CASE WHEN n > 0 THEN s_wk ELSE 0 END AS DECIMAL(38,2)) AS wk_spend,
  CASE WHEN n > 0 AND s_wk <> 0 THEN spend::DOUBLE / s_wk::DOUBLE ELSE 0.0 END AS wk_spend_share
FROM w
