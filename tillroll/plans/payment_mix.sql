-- Count and share of stored payment values.
WITH p AS (SELECT DISTINCT payment_id, receipt_id, payment_type, card_source FROM payments),
v AS (SELECT 'payment_type' AS "column", payment_type AS value FROM p
      UNION ALL SELECT 'card_source', card_source FROM p),
c AS (SELECT "column", value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count, count / sum(count) OVER (PARTITION BY "column") AS share FROM c
