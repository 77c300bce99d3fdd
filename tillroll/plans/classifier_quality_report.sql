-- Per cohort and class: support, precision, recall, F1, accuracy.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
p AS (SELECT cohort, trips_lt_5 AS y, CAST(probability > 0.14 AS INTEGER) AS yhat FROM s),
k AS (SELECT * FROM (VALUES (0), (1)) t(class)),
c AS (SELECT p.cohort, k.class, count(*) FILTER (WHERE y = class) AS support,
        count(*) FILTER (WHERE y = class AND yhat = class) AS tp,
        count(*) FILTER (WHERE y <> class AND yhat = class) AS fp,
        count(*) FILTER (WHERE y = class AND yhat <> class) AS fn,
        avg(CAST(y = yhat AS DOUBLE)) AS accuracy
      FROM p CROSS JOIN k GROUP BY ALL),
r AS (SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT cohort, CAST(class AS INTEGER) AS class, support, tp, fp, fn, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1, accuracy
FROM r
