-- Shopping rhythm per household.
WITH {trips_common}, days AS (SELECT household_id, receipt_date FROM base GROUP BY ALL),
g AS (SELECT household_id, receipt_date - lag(receipt_date) OVER (PARTITION BY household_id ORDER BY receipt_date) AS gap FROM days),
gs AS (SELECT household_id, avg(gap) AS mean_gap, quantile_cont(gap, 0.5) AS median_gap, quantile_cont(gap, 0.9) AS p90_gap,
              max(gap) AS max_gap FROM g GROUP BY ALL),
w AS (SELECT household_id, week, count(*) AS n FROM base GROUP BY ALL),
ws AS (SELECT household_id, count(*) AS active_weeks, sum(n) AS trips, avg(CAST(n < 5 AS DOUBLE)) AS share_weeks_lt_5 FROM w GROUP BY ALL),
sd AS (SELECT household_id, count(*) AS shopping_days FROM days GROUP BY ALL)
SELECT ws.household_id, ws.trips::BIGINT AS trips, sd.shopping_days, ws.active_weeks, ws.trips / ws.active_weeks AS trips_per_active_week,
       ws.share_weeks_lt_5, gs.mean_gap, gs.median_gap, gs.p90_gap, CAST(gs.max_gap AS INTEGER) AS max_gap
FROM ws JOIN sd USING (household_id) LEFT JOIN gs USING (household_id)
