-- Caps at interpolated quantiles, applied to each trip.
WITH {trips_common}, {wide_common},
v AS (SELECT receipt_id, "column", value, q FROM (
  SELECT receipt_id, 'total_price' AS "column", total_price::DOUBLE AS value, 0.95 AS q FROM wide
  UNION ALL SELECT receipt_id, 'nbr_trips_per_wk', nbr_trips_per_wk::DOUBLE, 0.95 FROM wide
  UNION ALL SELECT receipt_id, 'nbr_items_per_wk', nbr_items_per_wk::DOUBLE, 0.95 FROM wide
  UNION ALL SELECT receipt_id, 'expenditure_per_wk', expenditure_per_wk::DOUBLE, 0.95 FROM wide
  UNION ALL SELECT receipt_id, 'electronics_exp_receipt', electronics_exp_receipt::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'electronics_exp_wk', electronics_exp_wk::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'education_exp_receipt', education_exp_receipt::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'education_exp_wk', education_exp_wk::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'diy_exp_receipt', diy_exp_receipt::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'diy_exp_wk', diy_exp_wk::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'cosmetics_and_selfcare_exp_receipt', cosmetics_and_selfcare_exp_receipt::DOUBLE, 0.99 FROM wide
  UNION ALL SELECT receipt_id, 'cosmetics_and_selfcare_exp_wk', cosmetics_and_selfcare_exp_wk::DOUBLE, 0.99 FROM wide)),
caps AS (SELECT "column", quantile_cont(value, 0.95) AS cap FROM v WHERE q = 0.95 GROUP BY "column"
         UNION ALL SELECT "column", quantile_cont(value, 0.99) FROM v WHERE q = 0.99 GROUP BY "column")
SELECT v.receipt_id, v."column", v.value, caps.cap, CASE WHEN v.value > caps.cap THEN caps.cap ELSE v.value END AS capped
FROM v JOIN caps USING ("column")
