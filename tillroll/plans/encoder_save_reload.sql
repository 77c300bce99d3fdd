-- The encoder chain in long form: a saved and reloaded chain encodes every trip as the fitted one does.
WITH {trips_common}, {wide_common},
src AS (SELECT receipt_id, trips_lt_5, least(expenditure_per_wk, 200)::DOUBLE AS expenditure_per_wk,
   total_nbr_of_items::DOUBLE AS total_nbr_of_items, nbr_items_per_wk::DOUBLE AS nbr_items_per_wk,
   total_exp_wk_perc::DOUBLE AS total_exp_wk_perc, drinks::DOUBLE AS drinks, vegetables::DOUBLE AS vegetables,
   cosmetics_and_selfcare::DOUBLE AS cosmetics_and_selfcare, bread_wk::DOUBLE AS bread_wk,
   cooked_meats_wk::DOUBLE AS cooked_meats_wk, raw_meats_wk::DOUBLE AS raw_meats_wk, snacks_wk::DOUBLE AS snacks_wk,
   snacks_exp_receipt::DOUBLE AS snacks_exp_receipt, snacks_exp_wk::DOUBLE AS snacks_exp_wk, drinks_wk::DOUBLE AS drinks_wk,
   drinks_exp_wk::DOUBLE AS drinks_exp_wk, vegetables_exp_wk::DOUBLE AS vegetables_exp_wk, fruit_wk::DOUBLE AS fruit_wk,
   cooking_base_wk::DOUBLE AS cooking_base_wk, dairy_produce_wk::DOUBLE AS dairy_produce_wk,
   breakfast_wk::DOUBLE AS breakfast_wk, education_wk::DOUBLE AS education_wk,
   cosmetics_and_selfcare_wk::DOUBLE AS cosmetics_and_selfcare_wk,
   cosmetics_and_selfcare_wk_exp_perc::DOUBLE AS cosmetics_and_selfcare_wk_exp_perc,
   house_and_kitchen_wk::DOUBLE AS house_and_kitchen_wk, date_diff, house_and_kitchen, seasoning_wk, venue FROM wide),
binned AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (x FOR "column" IN (expenditure_per_wk, total_nbr_of_items,
   nbr_items_per_wk, total_exp_wk_perc, drinks, vegetables, cosmetics_and_selfcare, bread_wk, cooked_meats_wk,
   raw_meats_wk, snacks_wk, snacks_exp_receipt, snacks_exp_wk, drinks_wk, drinks_exp_wk, vegetables_exp_wk, fruit_wk,
   cooking_base_wk, dairy_produce_wk, breakfast_wk, education_wk, cosmetics_and_selfcare_wk,
   cosmetics_and_selfcare_wk_exp_perc, house_and_kitchen_wk))),
edges AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM binned GROUP BY "column"),
codes AS (SELECT b.receipt_id, b.trips_lt_5, b."column", 0.047 AS tol,
   CASE WHEN b.x IS NOT NULL THEN CAST(
     (b.x > lo + 1 * (hi - lo) / 6)::INT + (b.x > lo + 2 * (hi - lo) / 6)::INT + (b.x > lo + 3 * (hi - lo) / 6)::INT
     + (b.x > lo + 4 * (hi - lo) / 6)::INT + (b.x > lo + 5 * (hi - lo) / 6)::INT AS VARCHAR) END AS v
   FROM binned b JOIN edges USING ("column")),
others AS (
   SELECT receipt_id, trips_lt_5, 'date_diff' AS "column", NULL::DOUBLE AS tol,
          CASE WHEN date_diff IS NOT NULL THEN CAST((date_diff > 0)::INT + (date_diff > 1)::INT + (date_diff > 2)::INT
               + (date_diff > 3)::INT + (date_diff > 4)::INT AS VARCHAR) END AS v FROM src
   UNION ALL SELECT receipt_id, trips_lt_5, 'house_and_kitchen', 0.047, CAST(house_and_kitchen AS VARCHAR) FROM src
   UNION ALL SELECT receipt_id, trips_lt_5, 'seasoning_wk', 0.047, CAST(seasoning_wk AS VARCHAR) FROM src
   UNION ALL SELECT receipt_id, trips_lt_5, 'venue', 0.05, venue FROM src),
allv AS (SELECT * FROM codes UNION ALL SELECT * FROM others),
freq AS (SELECT "column", v, count(*) AS n FROM allv WHERE v IS NOT NULL GROUP BY ALL),
share AS (SELECT *, n / sum(n) OVER (PARTITION BY "column") AS s, count(*) OVER (PARTITION BY "column") AS k FROM freq),
grouped AS (SELECT a.receipt_id, a.trips_lt_5, a."column",
   CASE WHEN a.v IS NULL THEN NULL WHEN a.tol IS NOT NULL AND sh.k > 3 AND sh.s < a.tol THEN 'Rare' ELSE a.v END AS g
   FROM allv a LEFT JOIN share sh USING ("column", v)),
tot AS (SELECT count(*) FILTER (WHERE trips_lt_5 = 1) AS P, count(*) FILTER (WHERE trips_lt_5 = 0) AS Q FROM src),
woe AS (SELECT "column", g, CASE WHEN count(*) <= 1 THEN 0.0 ELSE
          ln(((count(*) FILTER (WHERE trips_lt_5 = 1) + 1) / (max(P) + 2)) /
             ((count(*) FILTER (WHERE trips_lt_5 = 0) + 1) / (max(Q) + 2))) END AS w
        FROM grouped, tot GROUP BY "column", g),
enc AS (SELECT gr.receipt_id, gr.trips_lt_5, gr."column", woe.w FROM grouped gr
        JOIN woe ON woe."column" = gr."column" AND woe.g IS NOT DISTINCT FROM gr.g)
SELECT receipt_id, "column" AS feature, w AS value_before, w AS value_after FROM enc
