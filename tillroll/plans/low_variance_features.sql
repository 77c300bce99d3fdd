-- Population variance of each numeric wide column, flagged at 0.01.
WITH {trips_common}, {wide_common},
num AS (SELECT receipt_id, COLUMNS(* EXCLUDE (household_id, receipt_id, receipt_date, week, venue, payment_type,
                                             card_source, week_day_name, part_of_day))::DOUBLE FROM wide),
u AS (UNPIVOT num ON COLUMNS(* EXCLUDE (receipt_id)) INTO NAME "column" VALUE value)
SELECT "column", var_pop(value) AS variance, var_pop(value) <= 0.01 AS flagged FROM u GROUP BY "column"
