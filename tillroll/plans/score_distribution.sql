-- Logged probabilities in ten bins per cohort and observed outcome, empty bins included.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
edges AS (SELECT CAST(range AS INTEGER) AS bin, (range - 1)::DOUBLE / 10 AS lo, CASE WHEN range = 10 THEN 2.0 ELSE range::DOUBLE / 10 END AS hi
          FROM range(1, 11)),
cells AS (SELECT cohort, label, bin, lo, hi FROM (SELECT DISTINCT cohort FROM s), (VALUES (0), (1)) l(label), edges)
SELECT c.cohort, c.label, c.bin, count(s.score_id) AS count,
  count(s.score_id)::DOUBLE / nullif((SELECT count(*) FROM s x WHERE x.cohort = c.cohort AND x.trips_lt_5 = c.label), 0) AS share
FROM cells c LEFT JOIN s ON s.cohort = c.cohort AND s.trips_lt_5 = c.label AND s.probability >= c.lo AND s.probability < c.hi
GROUP BY c.cohort, c.label, c.bin
