-- Predicted-class shares per cohort and their drift test.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE probability IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE cohort = 'baseline' AND probability <= 0.14) AS b0,
             count(*) FILTER (WHERE cohort = 'baseline' AND probability > 0.14) AS b1,
             count(*) FILTER (WHERE cohort = 'current' AND probability <= 0.14) AS c0,
             count(*) FILTER (WHERE cohort = 'current' AND probability > 0.14) AS c1 FROM s),
x AS (SELECT *, b0 + b1 AS n, c0 + c1 AS m, (b0 + c0) / (b0 + b1 + c0 + c1) AS pool FROM c),
t AS (SELECT *, (b0 / n - c0 / m) / sqrt(pool * (1 - pool) * (1 / n + 1 / m)) AS z,
        sqrt(greatest(0,
          (CASE WHEN b0 > 0 THEN b0 / n * ln((b0 / n) / ((b0 / n + c0 / m) / 2)) ELSE 0 END
         + CASE WHEN c0 > 0 THEN c0 / m * ln((c0 / m) / ((b0 / n + c0 / m) / 2)) ELSE 0 END
         + CASE WHEN b1 > 0 THEN b1 / n * ln((b1 / n) / ((b1 / n + c1 / m) / 2)) ELSE 0 END
         + CASE WHEN c1 > 0 THEN c1 / m * ln((c1 / m) / ((b1 / n + c1 / m) / 2)) ELSE 0 END) / 2)) AS js FROM x)
SELECT CAST(k AS INTEGER) AS class, CASE k WHEN 0 THEN b0 ELSE b1 END AS baseline_count,
  CASE k WHEN 0 THEN c0 ELSE c1 END AS current_count,
  CASE k WHEN 0 THEN b0 ELSE b1 END / n AS baseline_share, CASE k WHEN 0 THEN c0 ELSE c1 END / m AS current_share,
  CASE WHEN n <= 1000 THEN 'z' ELSE 'js' END AS test, CASE WHEN n <= 1000 THEN z ELSE js END AS statistic,
  coalesce(CASE WHEN n <= 1000 THEN abs(z) > 1.96 ELSE js >= 0.1 END, false) AS drifted
FROM t CROSS JOIN (VALUES (0), (1)) v(k)
