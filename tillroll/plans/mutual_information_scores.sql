-- Binned (six equal-width bins) mutual information of each numeric wide column with receipt spend.
WITH {trips_common}, {wide_common},
num AS (SELECT receipt_id, total_price::DOUBLE AS _t,
               COLUMNS(* EXCLUDE (household_id, receipt_id, receipt_date, week, venue, payment_type, card_source,
                                  week_day_name, part_of_day, total_price, total_exp_wk_perc))::DOUBLE FROM wide),
u AS (UNPIVOT num ON COLUMNS(* EXCLUDE (receipt_id, _t)) INTO NAME "column" VALUE x),
allc AS (SELECT DISTINCT "column" FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (receipt_id, _t)), 0) FROM num LIMIT 1)
                                        ON COLUMNS(*) INTO NAME "column" VALUE x)),
tb AS (SELECT min(_t) AS lo, max(_t) AS hi FROM num),
xb AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM u GROUP BY "column"),
coded AS (SELECT u."column",
   (u.x > xb.lo + 1 * (xb.hi - xb.lo) / 6)::INT + (u.x > xb.lo + 2 * (xb.hi - xb.lo) / 6)::INT
   + (u.x > xb.lo + 3 * (xb.hi - xb.lo) / 6)::INT + (u.x > xb.lo + 4 * (xb.hi - xb.lo) / 6)::INT
   + (u.x > xb.lo + 5 * (xb.hi - xb.lo) / 6)::INT AS cx,
   (u._t > tb.lo + 1 * (tb.hi - tb.lo) / 6)::INT + (u._t > tb.lo + 2 * (tb.hi - tb.lo) / 6)::INT
   + (u._t > tb.lo + 3 * (tb.hi - tb.lo) / 6)::INT + (u._t > tb.lo + 4 * (tb.hi - tb.lo) / 6)::INT
   + (u._t > tb.lo + 5 * (tb.hi - tb.lo) / 6)::INT AS ct
  FROM u JOIN xb USING ("column"), tb WHERE u._t IS NOT NULL),
j AS (SELECT "column", cx, ct, count(*) AS n FROM coded GROUP BY ALL),
p AS (SELECT "column", n / sum(n) OVER (PARTITION BY "column") AS p,
             sum(n) OVER (PARTITION BY "column", cx) / sum(n) OVER (PARTITION BY "column") AS px,
             sum(n) OVER (PARTITION BY "column", ct) / sum(n) OVER (PARTITION BY "column") AS py FROM j),
s AS (SELECT allc."column", greatest(coalesce(sum(p * ln(p / (px * py))), 0), 0) AS score
      FROM allc LEFT JOIN p USING ("column") GROUP BY allc."column")
SELECT "column", score, CAST(row_number() OVER (ORDER BY round(score, 12) DESC, "column") AS INTEGER) AS rank FROM s
