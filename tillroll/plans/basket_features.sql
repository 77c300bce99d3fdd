-- The 28 classifier features of each planned basket from its household's trailing 7 days.
WITH {trips_common}, {wide_common},
b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
hist AS (SELECT b.basket_id, t.household_id, t.receipt_id, t.receipt_date, t.total_nbr_of_items, t.total_price
         FROM b JOIN base t ON t.household_id = b.household_id
          AND t.receipt_date > b.receipt_date - 7 AND t.receipt_date <= b.receipt_date),
own AS (SELECT b.basket_id, b.household_id, 9223372036854775807 AS receipt_id, b.receipt_date, b.total_nbr_of_items,
               b.total_price, b.venue_id, v.venue FROM b LEFT JOIN venue_details v USING (venue_id)),
rows AS (SELECT basket_id, household_id, receipt_id, receipt_date, total_nbr_of_items, total_price FROM hist
         UNION ALL SELECT basket_id, household_id, receipt_id, receipt_date, total_nbr_of_items, total_price FROM own),
e AS (SELECT basket_id, unnest(items) AS entry FROM b WHERE len(items) > 0),
own_cat AS (
  SELECT o.basket_id, c.category,
    count(e.entry) FILTER (WHERE
        coalesce(len(list_filter(c.include, lambda x: contains(lower(e.entry.name), x))) > 0
                 AND len(list_filter(c.exclude, lambda x: contains(lower(e.entry.name), x))) = 0, false)
        OR coalesce(list_contains(c.venue_ids, o.venue_id), false)
        OR coalesce(list_contains(c.exact_names, o.venue), false)) AS n,
    coalesce(sum(e.entry.price) FILTER (WHERE
        coalesce(len(list_filter(c.include, lambda x: contains(lower(e.entry.name), x))) > 0
                 AND len(list_filter(c.exclude, lambda x: contains(lower(e.entry.name), x))) = 0, false)
        OR coalesce(list_contains(c.venue_ids, o.venue_id), false)
        OR coalesce(list_contains(c.exact_names, o.venue), false)), 0)::DECIMAL(28,2) AS s
  FROM own o CROSS JOIN category_rules c LEFT JOIN e USING (basket_id) GROUP BY ALL),
rc AS (SELECT h.basket_id, h.receipt_id, cl.category, cl.n, cl.spend AS s FROM hist h JOIN cat_long cl USING (receipt_id)
       UNION ALL SELECT basket_id, 9223372036854775807, category, n, s FROM own_cat),
rw AS (SELECT *, CAST(isoyear(receipt_date) AS VARCHAR) || '_' || CAST(week(receipt_date) AS VARCHAR) AS week,
              lag(receipt_date) OVER (PARTITION BY basket_id ORDER BY receipt_date, receipt_id) AS prev FROM rows),
mine AS (SELECT * FROM rw WHERE receipt_id = 9223372036854775807),
wk AS (SELECT m.basket_id, sum(r.total_nbr_of_items) AS items_wk, sum(r.total_price) AS exp_wk
       FROM mine m JOIN rw r ON r.basket_id = m.basket_id AND r.week = m.week GROUP BY m.basket_id),
cw AS (SELECT m.basket_id, rc.category, sum(rc.n) AS nw, sum(rc.s) AS sw
       FROM mine m JOIN rw r ON r.basket_id = m.basket_id AND r.week = m.week
       JOIN rc ON rc.basket_id = r.basket_id AND rc.receipt_id = r.receipt_id GROUP BY ALL),
oc AS (SELECT o.basket_id, o.category, o.n, o.s, cw.nw, cw.sw FROM own_cat o JOIN cw USING (basket_id, category)),
f AS (SELECT basket_id,
        max(CASE WHEN category = 'drinks' THEN n END) AS drinks,
        max(CASE WHEN category = 'vegetables' THEN n END) AS vegetables,
        max(CASE WHEN category = 'cosmetics_and_selfcare' THEN n END) AS cosmetics_and_selfcare,
        max(CASE WHEN category = 'bread' THEN nw END) AS bread_wk,
        max(CASE WHEN category = 'cooked_meats' THEN nw END) AS cooked_meats_wk,
        max(CASE WHEN category = 'raw_meats' THEN nw END) AS raw_meats_wk,
        max(CASE WHEN category = 'snacks' THEN nw END) AS snacks_wk,
        max(CASE WHEN category = 'snacks' THEN CASE WHEN n > 0 THEN s ELSE 0 END END)::DECIMAL(28,2) AS snacks_exp_receipt,
        max(CASE WHEN category = 'snacks' THEN CASE WHEN n > 0 THEN sw ELSE 0 END END)::DECIMAL(38,2) AS snacks_exp_wk,
        max(CASE WHEN category = 'drinks' THEN nw END) AS drinks_wk,
        max(CASE WHEN category = 'drinks' THEN CASE WHEN n > 0 THEN sw ELSE 0 END END)::DECIMAL(38,2) AS drinks_exp_wk,
        max(CASE WHEN category = 'vegetables' THEN CASE WHEN n > 0 THEN sw ELSE 0 END END)::DECIMAL(38,2) AS vegetables_exp_wk,
        max(CASE WHEN category = 'fruit' THEN nw END) AS fruit_wk,
        max(CASE WHEN category = 'cooking_base' THEN nw END) AS cooking_base_wk,
        max(CASE WHEN category = 'dairy_produce' THEN nw END) AS dairy_produce_wk,
        max(CASE WHEN category = 'breakfast' THEN nw END) AS breakfast_wk,
        max(CASE WHEN category = 'education' THEN nw END) AS education_wk,
        max(CASE WHEN category = 'cosmetics_and_selfcare' THEN nw END) AS cosmetics_and_selfcare_wk,
        max(CASE WHEN category = 'cosmetics_and_selfcare' THEN
              CASE WHEN n > 0 AND sw <> 0 THEN s::DOUBLE / sw::DOUBLE ELSE 0.0 END END) AS cosmetics_and_selfcare_wk_exp_perc,
        max(CASE WHEN category = 'house_and_kitchen' THEN nw END) AS house_and_kitchen_wk,
        max(CASE WHEN category = 'house_and_kitchen' THEN n END) AS house_and_kitchen,
        max(CASE WHEN category = 'seasoning' THEN nw END) AS seasoning_wk
      FROM oc GROUP BY basket_id)
SELECT m.basket_id, m.household_id, wk.exp_wk::DECIMAL(28,2) AS expenditure_per_wk, m.total_nbr_of_items,
  wk.items_wk::BIGINT AS nbr_items_per_wk,
  CASE WHEN wk.exp_wk <> 0 THEN m.total_price::DOUBLE / wk.exp_wk::DOUBLE END AS total_exp_wk_perc,
  f.drinks::BIGINT AS drinks, f.vegetables::BIGINT AS vegetables, f.cosmetics_and_selfcare::BIGINT AS cosmetics_and_selfcare,
  f.bread_wk::BIGINT AS bread_wk, f.cooked_meats_wk::BIGINT AS cooked_meats_wk, f.raw_meats_wk::BIGINT AS raw_meats_wk,
  f.snacks_wk::BIGINT AS snacks_wk, f.snacks_exp_receipt, f.snacks_exp_wk, f.drinks_wk::BIGINT AS drinks_wk,
  f.drinks_exp_wk, f.vegetables_exp_wk, f.fruit_wk::BIGINT AS fruit_wk, f.cooking_base_wk::BIGINT AS cooking_base_wk,
  f.dairy_produce_wk::BIGINT AS dairy_produce_wk, f.breakfast_wk::BIGINT AS breakfast_wk,
  f.education_wk::BIGINT AS education_wk, f.cosmetics_and_selfcare_wk::BIGINT AS cosmetics_and_selfcare_wk,
  f.cosmetics_and_selfcare_wk_exp_perc, f.house_and_kitchen_wk::BIGINT AS house_and_kitchen_wk,
  CAST(CASE WHEN m.prev IS NULL THEN 0 ELSE m.receipt_date - m.prev END AS INTEGER) AS date_diff,
  f.house_and_kitchen::BIGINT AS house_and_kitchen, f.seasoning_wk::BIGINT AS seasoning_wk, o.venue
FROM mine m JOIN wk USING (basket_id) JOIN f USING (basket_id) JOIN own o USING (basket_id)
