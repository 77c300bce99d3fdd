-- Numeric trip columns standardized with population deviation (0 becomes 1).
WITH {trips_common}, tfn AS (SELECT receipt_id, total_nbr_of_items::DOUBLE AS total_nbr_of_items, date_diff::DOUBLE AS date_diff,
                  hour::DOUBLE AS hour, nbr_trips_per_wk::DOUBLE AS nbr_trips_per_wk,
                  nbr_items_per_wk::DOUBLE AS nbr_items_per_wk, trips_lt_5::DOUBLE AS trips_lt_5,
                  total_price::DOUBLE AS total_price, expenditure_per_wk::DOUBLE AS expenditure_per_wk,
                  nbr_items_wk_perc, total_exp_wk_perc, avg_exp_item_per_wk FROM trip_features),
u AS (SELECT * FROM tfn UNPIVOT INCLUDE NULLS (value FOR "column" IN (
  total_nbr_of_items, date_diff, hour, nbr_trips_per_wk, nbr_items_per_wk, trips_lt_5, total_price,
  expenditure_per_wk, nbr_items_wk_perc, total_exp_wk_perc, avg_exp_item_per_wk))),
s AS (SELECT "column", avg(value) AS m, coalesce(nullif(stddev_pop(value), 0), 1) AS sd FROM u GROUP BY ALL)
SELECT u.receipt_id, u."column", u.value, (u.value - s.m) / s.sd AS scaled FROM u JOIN s USING ("column")
