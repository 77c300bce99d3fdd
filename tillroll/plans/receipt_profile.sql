-- Profile of the numeric trip columns.
WITH {trips_common}, u AS (
  UNPIVOT (SELECT receipt_id, total_nbr_of_items::DOUBLE AS total_nbr_of_items, date_diff::DOUBLE AS date_diff,
                  hour::DOUBLE AS hour, nbr_trips_per_wk::DOUBLE AS nbr_trips_per_wk,
                  nbr_items_per_wk::DOUBLE AS nbr_items_per_wk, trips_lt_5::DOUBLE AS trips_lt_5,
                  total_price::DOUBLE AS total_price, expenditure_per_wk::DOUBLE AS expenditure_per_wk,
                  nbr_items_wk_perc, total_exp_wk_perc, avg_exp_item_per_wk FROM trip_features)
  ON COLUMNS(* EXCLUDE (receipt_id)) INTO NAME "column" VALUE value)
SELECT "column", (SELECT count(*) FROM trip_features) AS rows, count(value) AS non_null, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min, max(value) AS max
FROM u GROUP BY "column"
