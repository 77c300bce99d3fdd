-- Six equal-width, right-closed bins per classifier input (weekly spend capped at 200 first).
WITH {trips_common}, {wide_common},
src AS (SELECT receipt_id, least(expenditure_per_wk, 200)::DOUBLE AS expenditure_per_wk,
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
   house_and_kitchen_wk::DOUBLE AS house_and_kitchen_wk FROM wide),
u AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR "column" IN (expenditure_per_wk, total_nbr_of_items,
   nbr_items_per_wk, total_exp_wk_perc, drinks, vegetables, cosmetics_and_selfcare, bread_wk, cooked_meats_wk,
   raw_meats_wk, snacks_wk, snacks_exp_receipt, snacks_exp_wk, drinks_wk, drinks_exp_wk, vegetables_exp_wk, fruit_wk,
   cooking_base_wk, dairy_produce_wk, breakfast_wk, education_wk, cosmetics_and_selfcare_wk,
   cosmetics_and_selfcare_wk_exp_perc, house_and_kitchen_wk))),
e AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM u GROUP BY "column")
SELECT u.receipt_id, u."column", u.value,
  CASE WHEN u.value IS NOT NULL THEN CAST(
    (u.value > lo + 1 * (hi - lo) / 6)::INT + (u.value > lo + 2 * (hi - lo) / 6)::INT + (u.value > lo + 3 * (hi - lo) / 6)::INT
    + (u.value > lo + 4 * (hi - lo) / 6)::INT + (u.value > lo + 5 * (hi - lo) / 6)::INT AS INTEGER) END AS code
FROM u JOIN e USING ("column")
