-- Runs of weeks in which a household spent more than its weekly mean.
WITH latest AS (SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY date_added DESC) = 1),
seen AS (SELECT household_id, date_trunc('week', receipt_date)::DATE AS monday, count(*) AS trips, sum(total_price) AS spend
         FROM latest WHERE total_price > 0 GROUP BY ALL),
span AS (SELECT household_id, min(monday) AS a, max(monday) AS z FROM seen GROUP BY household_id),
every AS (SELECT household_id, unnest(generate_series(a, z, INTERVAL 7 DAY))::DATE AS monday FROM span),
w AS (SELECT household_id, monday, coalesce(trips, 0) AS trips, coalesce(spend, 0) AS spend
      FROM every LEFT JOIN seen USING (household_id, monday)),
m AS (SELECT *, sum(spend) OVER h AS total, count(*) OVER h AS n, spend * count(*) OVER h > sum(spend) OVER h AS heavy
      FROM w WINDOW h AS (PARTITION BY household_id)),
g AS (SELECT *, count(*) FILTER (WHERE NOT heavy) OVER (PARTITION BY household_id ORDER BY monday) AS phase FROM m)
SELECT household_id, min(monday) AS first_day, max(monday) + 6 AS last_day, CAST(count(*) AS INTEGER) AS weeks,
  CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
  sum(spend)::DOUBLE - count(*) * any_value(total)::DOUBLE / any_value(n) AS excess
FROM g WHERE heavy GROUP BY household_id, phase
